WITH selected AS (
    SELECT 1 AS tree, * FROM ${facts}
    WHERE tipo_do_obito = 'Fetais' AND ano = (SELECT last_year FROM ${year_bounds})
        AND ${in_a_region} AND racacor IS NOT NULL
)
SELECT * EXCLUDE (tree) FROM ${icd_trees}
