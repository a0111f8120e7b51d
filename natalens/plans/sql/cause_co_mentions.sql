WITH
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS certificate, atestado FROM ${certificates}),
    mentions AS (
        SELECT DISTINCT certificate, left(piece, 3) AS category
        FROM (SELECT certificate, unnest(string_split_regex(atestado, '[/*]')) AS piece FROM numbered)
        WHERE piece <> ''
    ),
    counted AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM mentions)
SELECT
    a.category AS category_a, b.category AS category_b, count(*) AS together, a.n AS mentions_a, b.n AS mentions_b,
    count(*) * (SELECT count(DISTINCT certificate) FROM mentions) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.certificate = b.certificate AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n
HAVING count(*) >= 5
