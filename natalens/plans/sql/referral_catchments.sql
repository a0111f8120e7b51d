WITH RECURSIVE
    flows AS (
        SELECT codmunres, codmunocor, count(*) AS n FROM ${certificates}
        WHERE codmunres IS NOT NULL AND codmunocor IS NOT NULL GROUP BY ALL
    ),
    places AS (
        SELECT
            codigo, coalesce(sum(n), 0)::BIGINT AS obitos,
            coalesce(first(codmunocor ORDER BY n DESC, codmunocor), codigo) AS next_codigo
        FROM (SELECT codmunres AS codigo FROM flows UNION SELECT codmunocor FROM flows)
        LEFT JOIN flows ON codmunres = codigo
        GROUP BY codigo
    ),
    walks AS (
        SELECT codigo, [codigo] AS path, next_codigo AS ahead FROM places
        UNION ALL
        SELECT walks.codigo, list_append(path, ahead), next_codigo
        FROM walks JOIN places ON places.codigo = ahead WHERE NOT list_contains(path, ahead)
    ),
    ends AS (
        SELECT codigo, list_position(path, ahead) - 1 AS hops, list_min(path[list_position(path, ahead):]) AS hub
        FROM walks WHERE list_contains(path, ahead)
    )
SELECT codigo, obitos, next_codigo, hub, hops, (sum(obitos) OVER (PARTITION BY hub))::BIGINT AS catchment_obitos
FROM places JOIN ends USING (codigo)
