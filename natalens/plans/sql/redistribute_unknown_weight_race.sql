WITH RECURSIVE
    patterns AS (
        SELECT tipo_do_obito, ano, faixa_de_peso AS band, coalesce(racacor, 'Ignorado') AS race, count(*) AS n
        FROM ${deaths} WHERE ano IS NOT NULL AND tipo_do_obito IS NOT NULL GROUP BY ALL
    ),
    bands AS (
        SELECT *, unnest(['< 1500 g', '1500 a 1999 g', '2000 a 2499 g', '≥ 2500 g']) AS faixa_de_peso
        FROM (SELECT DISTINCT tipo_do_obito, ano FROM patterns)
    ),
    cells AS (SELECT *, unnest(['Branca', 'Preta', 'Amarela', 'Parda', 'Indígena']) AS racacor FROM bands),
    steps AS (
        SELECT *, 1::DOUBLE AS value, 0 AS step FROM cells
        UNION ALL
        SELECT tipo_do_obito, ano, faixa_de_peso, racacor, sum(piece), step + 1
        FROM (
            SELECT *, n * value / sum(value) OVER (PARTITION BY tipo_do_obito, ano, band, race) AS piece
            FROM steps JOIN patterns USING (tipo_do_obito, ano)
            WHERE step < 20 AND band IN (faixa_de_peso, 'Sem informação') AND race IN (racacor, 'Ignorado')
        )
        GROUP BY ALL
    )
SELECT cells.*, coalesce(value, 0) AS obitos
FROM cells LEFT JOIN (FROM steps WHERE step = 20) USING (tipo_do_obito, ano, faixa_de_peso, racacor)
