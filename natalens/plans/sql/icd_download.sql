SELECT * REPLACE ('Neonatais' AS tipo_do_obito)
FROM (
    SELECT
        regiao, ano, capitulo_cid10, grupo_cid10, causabas_categoria, tipo_do_obito, faixa_de_peso, racacor,
        sum(obitos)::BIGINT AS obitos
    FROM ${facts}
    WHERE ${is_neonatal} AND ano = 2023 AND ${in_a_region} AND racacor IS NOT NULL
    GROUP BY ALL
)
