WITH
    born AS (SELECT res_codigo_adotado AS codmunres, count(*) AS n FROM births GROUP BY ALL),
    died AS (SELECT codmunres, count(*) AS d FROM infant_deaths GROUP BY ALL),
    places AS (
        SELECT codmunres, left(codmunres, 2) AS state, n, coalesce(d, 0) AS obitos, obitos / n AS r
        FROM born LEFT JOIN died USING (codmunres) WHERE codmunres IS NOT NULL
    ),
    means AS (SELECT state, sum(obitos) / sum(n) AS m FROM places GROUP BY ALL),
    priors AS (
        SELECT state, m, greatest((sum(n * (r - m) ^ 2) - count(*) * m) / sum(n), 0) AS a
        FROM places JOIN means USING (state) GROUP BY state, m
    )
SELECT
    codmunres, n AS nascidos, obitos, 1000 * r AS raw_rate,
    CASE WHEN a = 0 THEN 0 ELSE a / (a + m / n) END AS own_weight, 1000 * (m + own_weight * (r - m)) AS smoothed_rate
FROM places JOIN priors USING (state)
