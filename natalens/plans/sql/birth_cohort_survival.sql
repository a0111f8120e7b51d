WITH
    babies AS (
        SELECT numerodn, ${day_of_birth} AS born, ${weight_band} AS faixa_de_peso FROM births
        WHERE born <= DATE '2025-12-31'
        QUALIFY row_number() OVER (PARTITION BY numerodn ORDER BY born, peso) = 1
    ),
    -- The linkage passes on a death's numerodo, so the day of death takes its place.
    dated AS (SELECT * REPLACE (${day_of_death} AS numerodo) FROM infant_deaths),
    linked AS (WITH infant_deaths AS (FROM dated) SELECT numerodo AS day, birth_numerodn FROM ${link_deaths_to_births}),
    followed AS (
        SELECT numerodn, born, faixa_de_peso, min(day) AS died
        FROM babies LEFT JOIN linked ON birth_numerodn = numerodn AND day BETWEEN born AND DATE '2025-12-31'
        GROUP BY ALL
    ),
    days AS (
        SELECT year(born)::INTEGER AS ano, faixa_de_peso, age::INTEGER AS age_days, count(*) AS at_risk,
            count(*) FILTER (died - born = age) AS obitos
        FROM (SELECT *, unnest(range(least(coalesce(died, DATE '2025-12-31') - born, 364) + 1)) AS age FROM followed)
        GROUP BY ALL
    )
SELECT *, product(1 - obitos / at_risk) OVER (PARTITION BY ano, faixa_de_peso ORDER BY age_days) AS survival FROM days
