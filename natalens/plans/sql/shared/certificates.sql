SELECT 'SIM-DOFET' AS sistema, * FROM fetal_deaths
UNION ALL BY NAME
SELECT 'SIM-DOINF' AS sistema, * FROM infant_deaths
