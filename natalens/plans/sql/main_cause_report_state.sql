WITH labelled AS (
    SELECT 1 AS tree, * FROM ${labelled_facts}
    WHERE tipo_do_obito = 'Fetais' AND ano = 2022 AND ${in_featured_state}
        AND faixa_de_peso <> '≥ 2500 g' AND racacor NOT IN ('Amarela', 'Indígena')
)
SELECT * EXCLUDE (tree) FROM ${main_cause_trees}
