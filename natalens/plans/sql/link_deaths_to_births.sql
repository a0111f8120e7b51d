WITH found AS (
    SELECT
        numerodo, numerodn, EXISTS (FROM births WHERE births.numerodn = death.numerodn) AS registered,
        (SELECT list(DISTINCT birth.numerodn) FROM births AS birth
            WHERE birth.dtnasc = death.dtnasc AND birth.sexo = death.sexo AND birth.peso = death.peso
                AND birth.idademae = death.idademae AND birth.res_codigo_adotado = death.codmunres) AS candidates
    FROM infant_deaths AS death
)
SELECT
    numerodo,
    CASE WHEN registered THEN numerodn WHEN len(candidates) = 1 THEN candidates[1] END AS birth_numerodn,
    CASE
        WHEN registered THEN 'number' WHEN candidates IS NULL THEN 'none'
        WHEN len(candidates) = 1 THEN 'attributes' ELSE 'ambiguous'
    END AS link
FROM found
