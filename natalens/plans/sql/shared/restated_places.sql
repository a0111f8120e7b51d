-- The places of the including statement's `fetched`, and those of the births for all other codes.
FROM fetched
UNION
SELECT res_codigo_adotado, res_munnome, res_sigla_uf, res_regiao FROM births
ANTI JOIN fetched ON codmunres = res_codigo_adotado
