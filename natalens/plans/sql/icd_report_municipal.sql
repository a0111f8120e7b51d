WITH selected AS (
    SELECT 1 AS tree, * FROM ${facts}
    WHERE tipo_do_obito = 'Fetais' AND ano = 2023 AND ${in_featured_state} AND municipio = 'Vila Brandélia'
        AND racacor IS NOT NULL
)
SELECT * EXCLUDE (tree) FROM ${icd_trees}
