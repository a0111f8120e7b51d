CASE WHEN peso SIMILAR TO ${decimal_pattern} THEN TRY_CAST(trim(peso) AS DOUBLE) END
