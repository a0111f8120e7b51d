WITH
    received AS (
        SELECT * REPLACE ({'number': numerodo, 'received_at': received_at} AS numerodo) FROM ${certificates}
    ),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY sistema, numerodo.number
            ORDER BY numerodo.received_at DESC, kept DESC, ano DESC NULLS LAST, tipo_do_obito DESC NULLS LAST
        ) AS age
        FROM ${classes}
    )
SELECT
    tipo_do_obito, ano, count(*) AS obitos, count(*) FILTER (age = 1) AS distinct_obitos,
    100 * (obitos - distinct_obitos) / nullif(distinct_obitos, 0) AS excess_percent
FROM ranked
WHERE kept
GROUP BY tipo_do_obito, ano
