WITH earlier AS ${facts}, later AS ${monthly_refresh}
SELECT *, true AS in_old, true AS in_new FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, true, false FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, false, true FROM (FROM later EXCEPT FROM earlier)
