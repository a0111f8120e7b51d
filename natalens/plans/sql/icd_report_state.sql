WITH selected AS (
    SELECT 1 AS tree, * FROM ${facts}
    WHERE ${is_neonatal} AND ano = 2023 AND ${in_featured_state} AND racacor IS NOT NULL
)
SELECT * EXCLUDE (tree) FROM ${icd_trees}
