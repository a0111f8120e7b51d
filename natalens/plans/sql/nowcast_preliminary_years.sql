WITH
    dated AS (
        SELECT
            sistema, date_trunc('month', ${day_of_death}) AS died, timezone('UTC', received_at) AS received,
            max(timezone('UTC', received_at)) OVER (PARTITION BY sistema) AS latest
        FROM ${certificates}
    ),
    lagged AS (SELECT *, date_diff('month', died, received) AS lag FROM dated WHERE lag >= 0),
    open_months AS (
        SELECT sistema, died, date_diff('month', died, latest) AS horizon, count(*) AS reported
        FROM lagged WHERE year(died) IN (2024, 2025) GROUP BY ALL
    )
SELECT *, reported / nullif(completeness, 0) AS expected
FROM (
    SELECT
        sistema, year(died)::INTEGER AS ano, month(died)::INTEGER AS mes, reported,
        (SELECT avg((lag <= horizon)::INTEGER) FROM lagged AS closed
            WHERE closed.sistema = open_months.sistema AND year(closed.died) BETWEEN 2012 AND 2023) AS completeness
    FROM open_months
)
