SELECT *, (row_number() OVER (PARTITION BY estado ORDER BY municipio COLLATE pt, municipio))::INTEGER AS sort_no
FROM (SELECT DISTINCT estado, municipio FROM ${facts} JOIN ${states} ON uf = sigla WHERE municipio IS NOT NULL)
