SELECT
    'fetal_facts' AS dataset, count(*) AS n_rows, sum(obitos)::BIGINT AS obitos,
    min(ano) AS first_year, max(ano) AS last_year
FROM ${build_fetal_facts}
UNION ALL SELECT 'infant_facts', count(*), sum(obitos)::BIGINT, min(ano), max(ano) FROM ${build_infant_facts}
UNION ALL SELECT 'icd', count(*), NULL, NULL, NULL FROM ${build_icd_dimension}
UNION ALL SELECT 'icd_full', count(*), NULL, NULL, NULL FROM ${build_icd_subcategory_dimension}
UNION ALL SELECT 'municipalities', count(*), NULL, NULL, NULL FROM ${build_municipality_dimension}
