SELECT DISTINCT cells[1] AS codmunres, cells[2] AS municipio, cells[3] AS uf, cells[4] AS regiao
FROM (SELECT list(cell ORDER BY column_no) AS cells FROM ${result_set_cells} GROUP BY response_id, row_no)
WHERE len(cells) = 5
