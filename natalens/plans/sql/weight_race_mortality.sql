WITH
    born AS (
        SELECT
            left(res_codigo_adotado, 2) AS state_code, ${year_of_birth} AS ano, ${weight_band} AS faixa_de_peso,
            ${race} AS racacor, count(*) AS n
        FROM births GROUP BY ALL
    ),
    died AS (
        SELECT left(codmunres, 2) AS state_code, ano, faixa_de_peso, racacor, count(*) AS d
        FROM ${deaths} WHERE ${is_neonatal} GROUP BY ALL
    ),
    rates AS (
        SELECT
            state_code, ano, faixa_de_peso, racacor, coalesce(n, 0) AS nascidos, coalesce(d, 0) AS obitos,
            1000 * obitos / n AS rate
        FROM born FULL JOIN died USING (state_code, ano, faixa_de_peso, racacor)
        WHERE state_code IS NOT NULL AND ano IS NOT NULL AND racacor IS NOT NULL
    )
SELECT rates.*, rates.rate / nullif(baseline.rate, 0) AS rate_ratio
FROM rates LEFT JOIN (FROM rates WHERE racacor = 'Branca') AS baseline USING (state_code, ano, faixa_de_peso)
