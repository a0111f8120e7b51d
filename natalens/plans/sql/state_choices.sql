SELECT estado AS uf, (row_number() OVER (ORDER BY estado COLLATE pt, estado))::INTEGER AS sort_no
FROM (SELECT DISTINCT estado FROM ${states})
