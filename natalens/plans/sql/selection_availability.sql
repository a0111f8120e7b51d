WITH
    placed AS (FROM ${facts} WHERE uf IS NOT NULL AND municipio IS NOT NULL),
    offers AS (
        SELECT *, unnest((SELECT list(DISTINCT choice) FROM ${type_choices})) AS choice
        FROM (SELECT DISTINCT uf, municipio FROM placed)
    ),
    held AS (
        SELECT uf, municipio, choice, sum(obitos)::BIGINT AS n
        FROM placed JOIN ${type_choices} USING (tipo_do_obito)
        WHERE ano = 2025 AND racacor IS NOT NULL GROUP BY ALL
    )
SELECT
    uf, municipio, choice AS tipo_do_obito, coalesce(n, 0) AS obitos,
    CASE
        WHEN n IS NULL THEN 'Não existem registros de óbitos ' || lower(choice) || ' para os filtros selecionados.'
    END AS message
FROM offers LEFT JOIN held USING (uf, municipio, choice)
