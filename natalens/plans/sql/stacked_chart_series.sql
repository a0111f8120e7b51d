SELECT
    *,
    100 * porc_obitos / sum(porc_obitos) OVER (PARTITION BY ano) AS stacked_percent,
    (count(DISTINCT grupo_principais) OVER ())::INTEGER AS n_causes,
    (count(DISTINCT ano) OVER ())::INTEGER AS n_years
FROM ${share_comparison_state}
