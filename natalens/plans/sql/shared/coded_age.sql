CASE WHEN idade SIMILAR TO ${decimal_pattern} THEN TRY_CAST(trim(idade) AS DOUBLE) END
