WITH single_deaths AS (
    SELECT ano, grupo_principais, unnest(range(obitos)) AS death
    FROM ${facts} WHERE tipo_do_obito = 'Fetais' AND racacor IS NOT NULL
)
SELECT wide.*, (SELECT count(*) FROM single_deaths WHERE ano IS NOT DISTINCT FROM wide.ano) AS obitos_totais
FROM single_deaths PIVOT (count(death) FOR grupo_principais IN (
    'principais_a00_b99', 'principais_j00_j99', 'principais_p00_p04', 'principais_p05_p08', 'principais_p10_p15',
    'principais_p20_p29', 'principais_p35_p39', 'principais_p50_p61', 'principais_p70_p74', 'principais_p75_p78',
    'principais_p80_p83', 'principais_p90_p96', 'principais_q00_q99', 'principais_outros'
)) AS wide
