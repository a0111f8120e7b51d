WITH labelled AS (
    SELECT 1 AS tree, * FROM ${labelled_facts}
    WHERE tipo_do_obito = 'Pós-neonatais' AND ano = 2023 AND regiao IN ('Norte', 'Nordeste', 'Sudeste')
)
SELECT * EXCLUDE (tree) FROM ${main_cause_trees}
