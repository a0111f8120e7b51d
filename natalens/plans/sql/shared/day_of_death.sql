CASE WHEN dtobito SIMILAR TO '[0-9]{8}' AND right(dtobito, 4) >= '1900' THEN try_strptime(dtobito, '%d%m%Y')::DATE END
