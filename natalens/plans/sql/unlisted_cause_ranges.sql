SELECT
    *,
    (SELECT min(ord) FROM icd_chapters WHERE causabas BETWEEN catinic AND catfim) AS chapter_ord,
    (SELECT min(ord) FROM icd_groups WHERE causabas BETWEEN catinic AND catfim) AS group_ord
FROM (SELECT left(causabas, 3) AS causabas, count(*) AS certificates FROM ${certificates} GROUP BY ALL)
WHERE causabas IS NOT NULL AND causabas NOT IN (SELECT cat FROM icd_categories)
