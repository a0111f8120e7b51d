-- Each code's last complete row in the saved responses.
SELECT cells[1] AS codmunres, cells[2] AS municipio, cells[3] AS uf, cells[4] AS regiao
FROM (SELECT response_id, row_no, list(cell ORDER BY column_no) AS cells FROM ${result_set_cells} GROUP BY ALL)
JOIN place_responses USING (response_id)
WHERE len(cells) = 5 AND list_count(cells[:4]) = 4
QUALIFY row_number() OVER (PARTITION BY cells[1] ORDER BY fetched_at DESC, response_id DESC, row_no DESC) = 1
