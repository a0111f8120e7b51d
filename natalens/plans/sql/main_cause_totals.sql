SELECT grupo_principais, label, count(*) AS obitos
FROM ${classified_certificates} JOIN ${main_causes} USING (grupo_principais)
GROUP BY ALL
