CASE WHEN dtnasc SIMILAR TO '[0-9]{8}' AND right(dtnasc, 4) >= '1900' THEN try_strptime(dtnasc, '%d%m%Y')::DATE END
