WITH received AS (FROM ${certificates} WHERE sistema = 'SIM-DOINF')
SELECT
    codigo, ano, municipio, uf, regiao, tipo_do_obito, causabas, grupo_principais, capitulo_cid10, grupo_cid10,
    causabas_categoria, faixa_de_peso, racacor, obitos
FROM ${fact_rows}
