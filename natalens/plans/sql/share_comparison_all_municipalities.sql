WITH
    population AS (FROM ${labelled_facts} WHERE tipo_do_obito = 'Fetais'),
    sides AS (
        SELECT [uf, municipio] AS side, * FROM population WHERE uf IS NOT NULL AND municipio IS NOT NULL
        UNION ALL
        SELECT [], * FROM population
    )
SELECT side[1] AS uf, side[2] AS municipio, * EXCLUDE (side) FROM ${places_against_national}
