SELECT
    name AS estado, ano, 'obitos_neonatais_' || ${snake_case_of_name} || ano AS file_name,
    count(DISTINCT (uf, regiao, capitulo_cid10, grupo_cid10, causabas_categoria, tipo_do_obito, faixa_de_peso, racacor))
        AS n_rows,
    sum(obitos)::BIGINT AS obitos
FROM ${facts} JOIN ${states} AS state(name, uf) USING (uf)
WHERE ${is_neonatal} AND ano IS NOT NULL AND racacor IS NOT NULL
GROUP BY ALL
