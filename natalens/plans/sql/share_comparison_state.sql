WITH population AS (
    SELECT *, ${in_featured_state} AS is_local FROM ${labelled_facts} WHERE tipo_do_obito = 'Fetais'
)
SELECT * FROM ${local_against_national}
