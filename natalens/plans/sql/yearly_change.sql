WITH
    counts AS (
        SELECT uf, tipo_do_obito, grupo_principais, ano, sum(obitos)::BIGINT AS n
        FROM ${facts} WHERE uf IS NOT NULL AND tipo_do_obito IS NOT NULL AND ano BETWEEN 2012 AND 2025 GROUP BY ALL
    ),
    grid AS (
        SELECT *, unnest(range(2012, 2026))::INTEGER AS ano
        FROM (SELECT DISTINCT uf, tipo_do_obito, grupo_principais FROM counts)
    ),
    points AS (
        SELECT
            uf, tipo_do_obito, grupo_principais, ano, coalesce(n, 0) AS obitos,
            lag(coalesce(n, 0)) OVER (PARTITION BY uf, tipo_do_obito, grupo_principais ORDER BY ano) AS previous
        FROM grid LEFT JOIN counts USING (uf, tipo_do_obito, grupo_principais, ano)
    )
SELECT
    * EXCLUDE (previous), obitos - previous AS change,
    100 * (obitos - previous) / nullif(previous, 0) AS change_percent, ano >= 2024 AS preliminary
FROM points
