WITH
    sides AS (
        SELECT [uf, tipo_do_obito] AS side, * FROM ${facts}
        WHERE ano BETWEEN 2012 AND 2023 AND uf IS NOT NULL AND tipo_do_obito IS NOT NULL AND racacor IS NOT NULL
    ),
    lines AS (
        SELECT
            side, grupo_principais, count(*)::INTEGER AS n_years,
            covar_pop(100 * n / total, ano) / nullif(var_pop(ano), 0) AS fitted_slope,
            avg(100 * n / total) + fitted_slope * (2025 - avg(ano)) AS fitted_share
        FROM ${share_cells} GROUP BY side, grupo_principais
    )
SELECT
    side[1] AS uf, side[2] AS tipo_do_obito, grupo_principais, n_years,
    CASE WHEN abs(fitted_slope) <= 1e-9 THEN 0 ELSE fitted_slope END AS slope,
    CASE WHEN abs(fitted_share) <= 1e-9 THEN 0 ELSE fitted_share END AS share_2025
FROM lines
