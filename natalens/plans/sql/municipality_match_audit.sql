WITH codes AS (
    SELECT
        codmunres,
        (SELECT count(*) FROM ${build_municipality_dimension} AS place
            WHERE place.codmunres IS NOT DISTINCT FROM death.codmunres) AS matches,
        obitos
    FROM (SELECT codmunres, count(*) AS obitos FROM ${deaths} GROUP BY ALL) AS death
)
SELECT *, 'unmatched' AS problem, 0::BIGINT AS extra_obitos FROM codes WHERE matches = 0
UNION ALL
SELECT *, 'multiplied', obitos * (matches - 1) FROM codes WHERE matches > 1
