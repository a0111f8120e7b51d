WITH
    born AS (
        SELECT
            left(res_codigo_adotado, 2) AS state_code, ${year_of_birth} AS ano, ${weight_band} AS faixa_de_peso,
            count(*) AS n
        FROM births GROUP BY ALL
    ),
    died AS (
        SELECT
            left(codmunres, 2) AS state_code, ano, faixa_de_peso, count(*) FILTER (sistema = 'SIM-DOFET') AS fetal,
            count(*) FILTER (sistema = 'SIM-DOINF') AS early
        FROM ${deaths} WHERE tipo_do_obito IN ('Fetais', 'Neonatais precoces') GROUP BY ALL
    )
SELECT
    state_code, ano, faixa_de_peso, coalesce(n, 0) AS nascidos, coalesce(fetal, 0) AS fetais,
    coalesce(early, 0) AS precoces, 1000 * (fetais + precoces) / nullif(nascidos + fetais, 0) AS rate
FROM born FULL JOIN died USING (state_code, ano, faixa_de_peso)
WHERE state_code IS NOT NULL AND ano IS NOT NULL
