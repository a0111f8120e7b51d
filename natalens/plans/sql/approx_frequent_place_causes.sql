SELECT codmunres, left(causabas, 3) AS causabas, count(*) AS obitos
FROM ${certificates}
WHERE codmunres IS NOT NULL AND causabas IS NOT NULL
GROUP BY 1, 2
QUALIFY 5000 * obitos >= sum(obitos) OVER ()
