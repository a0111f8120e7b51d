WITH fields AS (
    SELECT
        sistema, ${year_of_death} AS ano, left(codmunres, 2) AS state_code,
        unnest(['causabas', 'peso', 'racacor', 'semagestac']) AS field,
        unnest([causabas, peso, racacor, semagestac]) AS value,
        unnest([NULL, '9999', '9', '99']) AS unknown_code
    FROM ${certificates}
)
SELECT
    sistema, ano, state_code, field, count(*) AS certificates,
    count(*) FILTER (value IS NULL OR value SIMILAR TO ' *') AS n_missing,
    count(*) FILTER (value = unknown_code) AS n_unknown,
    100 * (certificates - n_missing - n_unknown) / certificates AS complete_percent
FROM fields
GROUP BY sistema, ano, state_code, field
