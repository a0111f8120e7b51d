SELECT fact.* REPLACE (label AS grupo_principais)
FROM ${facts} AS fact JOIN ${main_causes} USING (grupo_principais)
WHERE racacor IS NOT NULL
