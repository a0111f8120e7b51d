CASE WHEN semagestac SIMILAR TO ${decimal_pattern} THEN TRY_CAST(trim(semagestac) AS DOUBLE) END
