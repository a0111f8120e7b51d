WITH received AS (SELECT * EXCLUDE (ano) FROM ${ingest_death_extracts})
SELECT * FROM ${fact_rows}
