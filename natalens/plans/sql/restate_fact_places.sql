-- Counts the certificates afresh under the restated places, which the job must match without reading them.
WITH
    fetched AS ${current_places},
    moved AS (
        SELECT DISTINCT codigo FROM ${facts} AS stored JOIN fetched ON codigo = codmunres
        WHERE [stored.municipio, stored.uf, stored.regiao]
            IS DISTINCT FROM [fetched.municipio, fetched.uf, fetched.regiao]
    )
SELECT *, coalesce(codigo IN (FROM moved), false) AS restated
FROM ${facts build_municipality_dimension=restated_places}
