-- All that publish_protected_counts returns but which further cells it hides, where several choices are right.
SELECT uf, ano, tipo_do_obito, municipio, grupo_principais, sum(obitos)::BIGINT AS obitos, sum(obitos) < 5 AS small
FROM ${facts}
WHERE uf IS NOT NULL AND municipio IS NOT NULL AND ano IS NOT NULL AND tipo_do_obito IS NOT NULL
GROUP BY uf, ano, tipo_do_obito, CUBE (municipio, grupo_principais)
