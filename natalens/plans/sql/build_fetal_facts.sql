WITH received AS (FROM ${certificates} WHERE sistema = 'SIM-DOFET')
SELECT * FROM ${fact_rows}
