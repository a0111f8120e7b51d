WITH
    latest AS (WITH received AS ${merge_certificate_updates} FROM ${fact_rows}),
    at_closing AS (
        WITH applied AS (FROM death_updates WHERE released_on <= DATE '2026-06-26'), received AS ${merged_certificates}
        FROM ${fact_rows}
    ),
    store AS (
        FROM ${facts} WHERE ano IS NULL OR ano < 2024
        UNION ALL FROM at_closing WHERE ano = 2024
        UNION ALL FROM latest WHERE ano > 2024
    )
SELECT
    ano, uf, tipo_do_obito, grupo_principais,
    CASE WHEN ano > 2024 THEN 'preliminary' WHEN ano = 2024 THEN 'newly closed' ELSE 'closed' END AS status,
    sum(if(is_stored, obitos, 0))::BIGINT AS obitos,
    sum(if(is_stored, -obitos, obitos))::BIGINT AS withheld
FROM (SELECT *, true AS is_stored FROM store UNION ALL SELECT *, false FROM latest)
GROUP BY ALL
