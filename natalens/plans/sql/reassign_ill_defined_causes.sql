WITH
    infants AS (
        SELECT
            ano, grupo_principais, [tipo_do_obito, faixa_de_peso, racacor] AS profile,
            coalesce(left(causabas, 1), '') IN ('', 'R') AS ill_defined
        FROM ${classify_infant_certificates}
    ),
    features AS (SELECT *, unnest([1, 2, 3]) AS feature, unnest(profile) AS value FROM infants),
    sizes AS (SELECT grupo_principais, count(*) AS n FROM infants WHERE NOT ill_defined GROUP BY ALL),
    vocabularies AS (SELECT feature, count(DISTINCT [value]) AS v FROM features GROUP BY ALL),
    seen AS (SELECT grupo_principais, feature, value, count(*) AS c FROM features WHERE NOT ill_defined GROUP BY ALL),
    scores AS (
        SELECT profile, class.grupo_principais, n * product((coalesce(c, 0) + 1) / (n + v)) AS score
        FROM (SELECT DISTINCT profile, feature, value FROM features) AS given
        JOIN vocabularies USING (feature)
        JOIN (SELECT *, unnest([1, 2, 3]) AS feature FROM sizes) AS class USING (feature)
        LEFT JOIN seen ON seen.grupo_principais = class.grupo_principais AND seen.feature = given.feature
            AND seen.value IS NOT DISTINCT FROM given.value
        GROUP BY profile, class.grupo_principais, n
    ),
    posteriors AS (SELECT *, score / sum(score) OVER (PARTITION BY profile) AS posterior FROM scores)
SELECT
    ano, posteriors.grupo_principais,
    count(*) FILTER (NOT ill_defined AND infants.grupo_principais = posteriors.grupo_principais) AS observed,
    coalesce(sum(posterior) FILTER (ill_defined), 0) AS reassigned
FROM infants JOIN posteriors ON infants.profile IS NOT DISTINCT FROM posteriors.profile
GROUP BY ALL
