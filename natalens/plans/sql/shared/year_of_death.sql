CASE WHEN right(dtobito, 4) SIMILAR TO '[0-9]{4}' THEN right(dtobito, 4)::INTEGER END
