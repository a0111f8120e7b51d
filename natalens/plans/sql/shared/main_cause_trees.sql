-- One tree for each value of `tree` in the including statement's `labelled`.
WITH selected AS (SELECT * REPLACE (grupo_principais AS grupo_cid10) FROM labelled)
SELECT * RENAME (grupo_cid10 AS grupo_principais) FROM ${icd_trees}
