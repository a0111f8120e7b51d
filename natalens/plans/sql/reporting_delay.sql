WITH delays AS (
    SELECT
        sistema, year(${day_of_death})::INTEGER AS ano, left(codmunres, 2) AS state_code,
        (timezone('UTC', received_at)::DATE - ${day_of_death})::INTEGER AS days
    FROM ${certificates}
)
SELECT
    sistema, ano, state_code, count(*) AS certificates,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    count(*) FILTER (days < 0) AS n_negative
FROM delays
WHERE ano IS NOT NULL
GROUP BY sistema, ano, state_code
