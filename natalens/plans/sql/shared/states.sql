SELECT DISTINCT
    trim(uf, E' \t') AS estado,
    nullif(nullif(trim(sigla_uf, E' \t'), ''), 'NA') AS sigla
FROM state_lookup
WHERE trim(uf, E' \t') NOT IN ('', 'NA')
