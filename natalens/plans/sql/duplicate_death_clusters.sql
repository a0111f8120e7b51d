WITH RECURSIVE
    records AS (
        SELECT DISTINCT numerodo, numerodn, dtobito, dtnasc, codmunres, sexo, peso, idademae FROM infant_deaths
    ),
    links AS (
        SELECT a.numerodo, b.numerodo AS other FROM records AS a JOIN records AS b USING (numerodn)
        UNION
        SELECT a.numerodo, b.numerodo
        FROM records AS a JOIN records AS b USING (dtobito, dtnasc, codmunres, sexo, peso, idademae)
    ),
    reached AS (
        SELECT numerodo, other FROM links WHERE numerodo <> other
        UNION
        SELECT reached.numerodo, links.other FROM reached JOIN links ON links.numerodo = reached.other
    )
SELECT numerodo, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY numerodo
