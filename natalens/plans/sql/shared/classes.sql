-- Classifies the rows of the including statement's `received`.
SELECT
    sistema, numerodo, codmunres,
    ${year_of_death} AS ano,
    CASE
        WHEN sistema = 'SIM-DOFET' THEN 'Fetais'
        WHEN ${coded_age} >= 228 THEN 'Pós-neonatais'
        WHEN ${coded_age} >= 207 THEN 'Neonatais tardios'
        WHEN ${coded_age} < 207 THEN 'Neonatais precoces'
    END AS tipo_do_obito,
    left(causabas, 3) AS causabas,
    coalesce(cause.grupo_principais, 'principais_outros') AS grupo_principais,
    ${weight_band} AS faixa_de_peso,
    ${race} AS racacor,
    CASE sistema
        WHEN 'SIM-DOINF' THEN true
        WHEN 'SIM-DOFET' THEN ${grams} >= 500 OR nullif(${weeks}, 99) >= 22 OR gestacao NOT IN ('1', '9')
    END IS TRUE AS kept
FROM received
LEFT JOIN (FROM ${main_causes} WHERE label LIKE '(%') AS cause
    ON left(causabas, 3) BETWEEN label[2:4] AND label[6:8]
    AND NOT (left(causabas, 3) > 'A99' AND left(causabas, 3) < 'B00')
