-- Zero-filled yearly shares for each value of `side` in the including statement's `sides`, rounded in integers.
WITH
    years AS (SELECT side, ano, sum(obitos) AS total FROM sides GROUP BY ALL),
    causes AS (SELECT DISTINCT side, grupo_principais FROM sides),
    counts AS (SELECT side, ano, grupo_principais, sum(obitos) AS n FROM sides GROUP BY ALL),
    cells AS (
        SELECT years.side, years.ano, causes.grupo_principais, total, coalesce(n, 0) AS n
        FROM years
        JOIN causes ON causes.side = years.side
        LEFT JOIN counts ON counts.side = years.side AND counts.ano IS NOT DISTINCT FROM years.ano
            AND counts.grupo_principais = causes.grupo_principais
    )
SELECT *, (1000 * n // total + (2 * (1000 * n % total) + 1000 * n // total % 2 > total)::INTEGER) / 10 AS share
FROM cells
