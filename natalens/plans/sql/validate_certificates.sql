SELECT sistema, numerodo, concat_ws(',',
    CASE WHEN ${day_of_death} IS NULL THEN 'dtobito' END,
    CASE WHEN NOT EXISTS (FROM births WHERE res_codigo_adotado = codmunres) THEN 'codmunres' END,
    CASE WHEN NOT EXISTS (FROM icd_categories WHERE cat = left(causabas, 3)) THEN 'causabas' END,
    CASE WHEN peso NOT SIMILAR TO ${decimal_pattern} THEN 'peso' END,
    CASE WHEN ${race} IS NULL THEN 'racacor' END,
    CASE WHEN sistema = 'SIM-DOINF' AND coalesce(idade, '') NOT SIMILAR TO ${decimal_pattern} THEN 'idade' END
) AS failed
FROM ${certificates}
WHERE failed <> ''
