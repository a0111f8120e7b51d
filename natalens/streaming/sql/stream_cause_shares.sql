WITH sides AS (
    SELECT tipo_do_obito AS side, ano, label AS grupo_principais, 1 AS obitos
    FROM ${classify_infant_certificates} JOIN ${main_causes} USING (grupo_principais)
    WHERE tipo_do_obito IS NOT NULL AND racacor IS NOT NULL
)
SELECT side AS tipo_do_obito, ano, grupo_principais, n::BIGINT AS obitos, share AS br_porc_obitos
FROM ${share_cells}
WHERE n > 0
