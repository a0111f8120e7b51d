CASE WHEN right(dtnasc, 4) SIMILAR TO '[0-9]{4}' THEN right(dtnasc, 4)::INTEGER END
