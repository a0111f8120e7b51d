WITH labelled AS (
    SELECT {'uf': uf, 'ano': ano, 'tipo_do_obito': choice} AS tree, *
    FROM ${labelled_facts} JOIN ${type_choices} USING (tipo_do_obito)
    WHERE uf IS NOT NULL AND ano IS NOT NULL
)
SELECT tree.*, * EXCLUDE (tree) FROM ${main_cause_trees}
