SELECT DISTINCT res_codigo_adotado AS codmunres, res_munnome AS municipio, res_sigla_uf AS uf, res_regiao AS regiao
FROM births
