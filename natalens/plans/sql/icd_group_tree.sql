WITH RECURSIVE
    parents AS (
        SELECT *, (
            SELECT max(outside.ord) FROM icd_groups AS outside
            WHERE outside.ord < inside.ord AND outside.catinic <= inside.catinic AND outside.catfim >= inside.catfim
        ) AS parent_ord
        FROM icd_groups AS inside
    ),
    descent AS (
        SELECT ord, ord AS root_ord, 0 AS depth FROM parents WHERE parent_ord IS NULL
        UNION ALL
        SELECT parents.ord, root_ord, depth + 1 FROM descent JOIN parents ON parents.parent_ord = descent.ord
    ),
    codes AS (
        SELECT *, (SELECT min(ord) FROM icd_groups WHERE code BETWEEN catinic AND catfim) AS first_ord
        FROM (SELECT left(causabas, 3) AS code, count(*) AS n FROM ${certificates} GROUP BY ALL)
    )
SELECT
    ord, parent_ord, root_ord, depth,
    (SELECT coalesce(sum(n), 0) FROM codes WHERE code BETWEEN catinic AND catfim)::BIGINT AS held,
    (SELECT coalesce(sum(n), 0) FROM codes WHERE first_ord = ord)::BIGINT AS assigned
FROM parents JOIN descent USING (ord)
