SELECT
    uf, 'obitos_fetais_' || ${snake_case_of_name} || '2025' AS file_name,
    count(DISTINCT (name, regiao, capitulo_cid10, grupo_principais, causabas_categoria, faixa_de_peso, racacor))
        AS n_rows,
    sum(obitos)::BIGINT AS obitos
FROM (SELECT municipio AS name, * FROM ${labelled_facts})
WHERE tipo_do_obito = 'Fetais' AND ano = 2025 AND uf IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
