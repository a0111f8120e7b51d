CASE
    WHEN ${grams} >= 2500 THEN '≥ 2500 g'
    WHEN ${grams} >= 2000 THEN '2000 a 2499 g'
    WHEN ${grams} >= 1500 THEN '1500 a 1999 g'
    WHEN ${grams} < 1500 THEN '< 1500 g'
    ELSE 'Sem informação'
END
