WITH labelled AS (
    SELECT 1 AS tree, * FROM ${labelled_facts}
    WHERE ${is_neonatal} AND ano = 2022 AND ${in_featured_state} AND municipio = 'Vila Brandélia'
)
SELECT * EXCLUDE (tree) FROM ${main_cause_trees}
