SELECT *, row_number() OVER (
    ORDER BY depth = 0, capitulo_cid10 COLLATE pt NULLS LAST, capitulo_cid10,
        depth > 1, grupo_cid10 COLLATE pt NULLS LAST, grupo_cid10,
        depth > 2, causabas_categoria COLLATE pt NULLS LAST, causabas_categoria,
        ${weight_rank} NULLS FIRST, ${race_rank} NULLS FIRST
) AS row_no
FROM ${icd_report_national}
