WITH sides AS (SELECT 1 AS side, * FROM ${facts} WHERE tipo_do_obito = 'Fetais' AND racacor IS NOT NULL)
SELECT ano, grupo_principais, total::BIGINT AS obitos_totais, 100 * n / total AS porc_obitos FROM ${share_cells}
