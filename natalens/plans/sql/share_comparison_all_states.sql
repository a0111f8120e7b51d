WITH
    population AS (FROM ${labelled_facts} WHERE ${is_neonatal}),
    sides AS (SELECT [uf] AS side, * FROM population WHERE uf IS NOT NULL UNION ALL SELECT [], * FROM population)
SELECT side[1] AS uf, * EXCLUDE (side) FROM ${places_against_national}
