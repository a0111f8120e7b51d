-- Compares each place in the including statement's `sides` with the country, whose `side` is the empty list.
WITH
    shares AS ${share_cells},
    grid AS (
        SELECT
            unnest((SELECT list(DISTINCT side) FROM shares WHERE len(side) > 0)) AS side,
            ano, grupo_principais, share
        FROM shares WHERE len(shares.side) = 0
    )
SELECT grid.side, grid.ano, grid.grupo_principais, place.share AS porc_obitos, grid.share AS br_porc_obitos
FROM grid
LEFT JOIN shares AS place ON place.side = grid.side AND place.ano IS NOT DISTINCT FROM grid.ano
    AND place.grupo_principais = grid.grupo_principais
