SELECT *, (by_band OR by_weeks OR by_weight) IS TRUE AS kept, count(*) AS certificates
FROM (
    SELECT
        ${year_of_death} AS ano, left(codmunres, 2) AS state_code, (gestacao NOT IN ('1', '9')) IS TRUE AS by_band,
        ${weeks} >= 22 AND ${weeks} <> 99 AS by_weeks, ${grams} >= 500 AS by_weight
    FROM fetal_deaths
)
GROUP BY ALL
