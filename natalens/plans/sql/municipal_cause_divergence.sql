WITH
    population AS (FROM ${facts} WHERE tipo_do_obito IS NOT NULL AND racacor IS NOT NULL),
    country AS (
        SELECT
            tipo_do_obito, grupo_principais, sum(obitos) AS br_n,
            sum(sum(obitos)) OVER (PARTITION BY tipo_do_obito) AS br_total
        FROM population GROUP BY tipo_do_obito, grupo_principais
    ),
    cells AS (
        SELECT uf, municipio, tipo_do_obito, grupo_principais, sum(obitos) AS n
        FROM population WHERE uf IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL
    ),
    places AS (SELECT uf, municipio, tipo_do_obito, sum(n) AS total FROM cells GROUP BY ALL),
    gaps AS (
        SELECT *, coalesce(n, 0) * br_total - br_n * total AS exact_gap, 100 * exact_gap / (total * br_total) AS gap
        FROM places
        JOIN country USING (tipo_do_obito)
        LEFT JOIN cells USING (uf, municipio, tipo_do_obito, grupo_principais)
    )
SELECT
    uf, municipio, tipo_do_obito, total::BIGINT AS obitos, sum(abs(gap)) / 2 AS divergence,
    first(grupo_principais ORDER BY exact_gap DESC, grupo_principais) AS excess_cause, max(gap) AS excess_points
FROM gaps
GROUP BY ALL
