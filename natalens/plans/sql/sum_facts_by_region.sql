SELECT * EXCLUDE (codigo, municipio, uf, obitos), sum(obitos)::BIGINT AS obitos
FROM ${facts}
GROUP BY ALL
