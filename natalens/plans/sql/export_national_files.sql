SELECT
    ano, 'obitos_pós-neonatais_nacional' || ano AS file_name,
    count(DISTINCT (regiao, capitulo_cid10, grupo_principais, causabas_categoria, faixa_de_peso, racacor)) AS n_rows,
    sum(obitos)::BIGINT AS obitos
FROM ${labelled_facts}
WHERE tipo_do_obito = 'Pós-neonatais' AND ano IS NOT NULL AND ${in_a_region}
GROUP BY ALL
