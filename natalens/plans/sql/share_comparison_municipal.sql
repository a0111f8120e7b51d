WITH population AS (
    SELECT
        *,
        municipio = 'Vila Brandélia' AND uf IN (SELECT sigla FROM ${states} WHERE estado = 'Galvínia') AS is_local
    FROM ${labelled_facts}
    WHERE ${is_neonatal} AND faixa_de_peso IN ('< 1500 g', '1500 a 1999 g')
)
SELECT * FROM ${local_against_national}
