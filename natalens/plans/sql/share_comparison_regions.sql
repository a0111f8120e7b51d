WITH population AS (
    SELECT
        ano, obitos, regiao IN ('Norte', 'Nordeste') AS is_local,
        CASE WHEN grupo_principais[2] IN ('A', 'J', 'Q') THEN grupo_principais ELSE 'Demais causas' END
            AS grupo_principais
    FROM ${labelled_facts}
    WHERE tipo_do_obito = 'Pós-neonatais'
)
SELECT * FROM ${local_against_national}
