WITH receipts AS (
    SELECT
        left(codmunres, 2) AS state_code, ${year_of_death} AS ano, timezone('UTC', received_at)::DATE AS day,
        unnest([0, 7, 14, 21]) AS days_back
    FROM infant_deaths
)
SELECT
    timezone('UTC', (day - ((isodow(day) + 2) % 7 + days_back)::INTEGER)::TIMESTAMP) AS window_start,
    state_code, count(*) AS certificates, count(*) FILTER (ano < year(day)) AS earlier_years
FROM receipts
GROUP BY ALL
