SELECT
    ano,
    depth::INTEGER AS depth,
    CASE WHEN depth < 1 THEN 'Total' ELSE capitulo_cid10 END AS capitulo_cid10,
    CASE WHEN depth < 2 THEN 'Todos' ELSE grupo_cid10 END AS grupo_cid10,
    CASE WHEN depth < 3 THEN 'Todas' ELSE causabas_categoria END AS causabas_categoria,
    CASE WHEN depth < 4 THEN 'Todas' ELSE causabas_subcategoria END AS causabas_subcategoria,
    count(*) AS obitos
FROM (
    SELECT *, ${year_of_death} AS ano, unnest(range(5)) AS depth
    FROM infant_deaths LEFT JOIN ${build_icd_subcategory_dimension} USING (causabas)
)
GROUP BY ALL
