WITH
    counted AS (
        SELECT res_codigo_adotado AS codmunres, ${day_of_birth} AS day, res_munnome AS municipio, res_sigla_uf AS uf,
            res_regiao AS regiao, count(*) AS n
        FROM births GROUP BY ALL
    ),
    daily AS (
        FROM counted WHERE codmunres IS NOT NULL AND day IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY codmunres, day ORDER BY n DESC, municipio, uf, regiao) = 1
    ),
    starts AS (
        FROM daily
        QUALIFY [municipio, uf, regiao] IS DISTINCT FROM
            lag([municipio, uf, regiao]) OVER (PARTITION BY codmunres ORDER BY day)
    ),
    periods AS (
        SELECT *, lead(day) OVER in_time AS valid_to, row_number() OVER in_time = 1 AS is_first FROM starts
        WINDOW in_time AS (PARTITION BY codmunres ORDER BY day)
    ),
    deaths AS (SELECT codmunres AS code, ${day_of_death} AS died_on FROM ${certificates} WHERE died_on IS NOT NULL)
SELECT codmunres, day AS valid_from, valid_to, municipio, uf, regiao, count(died_on) AS obitos
FROM periods
LEFT JOIN deaths ON code = codmunres AND (is_first OR died_on >= day) AND (valid_to IS NULL OR died_on < valid_to)
GROUP BY ALL
