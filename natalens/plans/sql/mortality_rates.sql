WITH
    born AS (SELECT res_codigo_adotado AS codmunres, ${year_of_birth} AS ano, count(*) AS n FROM births GROUP BY ALL),
    died AS (
        SELECT
            codmunres, ano, count(*) FILTER (sistema = 'SIM-DOFET') AS fetal,
            count(*) FILTER (${is_neonatal}) AS neonatal, count(*) FILTER (sistema = 'SIM-DOINF') AS infant
        FROM ${deaths} GROUP BY ALL
    )
SELECT
    codmunres, ano, coalesce(n, 0) AS nascidos, coalesce(fetal, 0) AS fetais, coalesce(neonatal, 0) AS neonatais,
    coalesce(infant, 0) AS infantis, 1000 * fetais / nullif(nascidos + fetais, 0) AS fetal_rate,
    1000 * neonatais / n AS neonatal_rate, 1000 * infantis / n AS infant_rate
FROM born FULL JOIN died USING (codmunres, ano)
WHERE codmunres IS NOT NULL AND ano IS NOT NULL
