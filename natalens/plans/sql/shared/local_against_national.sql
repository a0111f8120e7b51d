-- Compares the rows of the including statement's `population` that are `is_local` with all of them.
WITH
    sides AS (
        SELECT 'national' AS side, * FROM population
        UNION ALL
        SELECT 'local', * FROM population WHERE is_local
    ),
    shares AS ${share_cells}
SELECT country.ano, country.grupo_principais, place.share AS porc_obitos, country.share AS br_porc_obitos
FROM (FROM shares WHERE side = 'national') AS country
LEFT JOIN (FROM shares WHERE side = 'local') AS place
    ON place.ano IS NOT DISTINCT FROM country.ano AND place.grupo_principais = country.grupo_principais
