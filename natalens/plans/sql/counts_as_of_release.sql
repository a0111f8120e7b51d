WITH
    releases AS (SELECT DISTINCT released_on AS as_of FROM death_updates),
    originals AS (SELECT sistema, ${year_of_death} AS ano, count(*) AS original FROM ${certificates} GROUP BY ALL),
    stood AS (
        SELECT as_of, sistema, ${year_of_death} AS ano, count(*) AS certificates
        FROM releases,
            LATERAL (WITH applied AS (FROM death_updates WHERE released_on <= as_of) FROM ${merged_certificates})
        GROUP BY ALL
    )
SELECT as_of AS released_on, stood.sistema, stood.ano, certificates, certificates - coalesce(original, 0) AS net_change
FROM stood LEFT JOIN originals ON stood.sistema = originals.sistema AND stood.ano IS NOT DISTINCT FROM originals.ano
