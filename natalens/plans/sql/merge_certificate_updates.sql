WITH applied AS (FROM death_updates)
SELECT * FROM ${merged_certificates}
