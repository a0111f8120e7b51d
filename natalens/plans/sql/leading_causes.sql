WITH causes AS (
    SELECT uf, ano, tipo_do_obito, causabas, causabas_categoria, sum(obitos)::BIGINT AS obitos
    FROM ${facts} WHERE uf IS NOT NULL AND ano IS NOT NULL AND tipo_do_obito IS NOT NULL GROUP BY ALL
)
SELECT
    uf, ano, tipo_do_obito,
    (row_number() OVER (PARTITION BY uf, ano, tipo_do_obito ORDER BY obitos DESC, causabas))::INTEGER AS rank_no,
    causabas, causabas_categoria, obitos, 100 * obitos / total AS porc_obitos
FROM (SELECT *, sum(obitos) OVER (PARTITION BY uf, ano, tipo_do_obito) AS total FROM causes)
WHERE causabas IS NOT NULL
QUALIFY rank_no <= 5
