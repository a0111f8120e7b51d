-- A score that is held at zero equals the running sum of its steps less the lowest value that this sum has had.
WITH
    events AS (
        SELECT * FROM (
            SELECT res_codigo_adotado AS codmunres, ${day_of_birth} AS day, ${weight_band} AS band, 1 AS born
            FROM births
            UNION ALL
            SELECT codmunres, ${day_of_death}, ${weight_band}, 0 FROM infant_deaths
        )
        WHERE codmunres IS NOT NULL AND year(day) BETWEEN 2012 AND 2025
    ),
    rates AS (
        SELECT band, sum(1 - born) / nullif(sum(born), 0) AS rate FROM events WHERE year(day) <= 2023 GROUP BY ALL
    ),
    observed AS (
        SELECT codmunres, year(day) AS ano, month(day) AS mes, sum(1 - born) AS obitos, sum(born * rate) AS expected
        FROM events LEFT JOIN rates USING (band) GROUP BY ALL
    ),
    months AS (
        SELECT codmunres, ano, mes, coalesce(obitos, 0)::BIGINT AS obitos, coalesce(expected, 0) AS expected
        FROM (
            SELECT DISTINCT codmunres, (2012 + n // 12)::INTEGER AS ano, (n % 12 + 1)::INTEGER AS mes
            FROM (SELECT codmunres, unnest(range(168)) AS n FROM events WHERE born = 1 GROUP BY codmunres)
        ) LEFT JOIN observed USING (codmunres, ano, mes)
    ),
    summed AS (
        SELECT *, sum(obitos * ln(2) - expected) OVER in_order AS running, row_number() OVER in_order AS month_no
        FROM months WINDOW in_order AS (PARTITION BY codmunres ORDER BY ano, mes)
    ),
    scored AS (
        SELECT *, running - least(0, min(running) OVER (PARTITION BY codmunres ORDER BY month_no)) AS score FROM summed
    )
SELECT
    codmunres, ano::INTEGER AS ano, mes::INTEGER AS mes, obitos, expected, score,
    (month_no - max(if(score < 5, month_no, 0)) OVER (PARTITION BY codmunres ORDER BY month_no))::INTEGER
        AS alert_months
FROM scored
