SELECT * FROM ${facts} WHERE ano IS NULL OR ano NOT IN (2024, 2025)
UNION ALL
SELECT * FROM (WITH received AS ${merge_certificate_updates} FROM ${fact_rows}) WHERE ano IN (2024, 2025)
