WITH
    stripped AS (
        SELECT sistema, numerodo, received_at,
            nullif(trim(COLUMNS('^(dtobito|codmunres|causabas|peso|racacor|gestacao|semagestac|idade)$'), ' '), '')
        FROM ${certificates}
    ),
    parsed AS (
        SELECT
            *,
            CASE
                WHEN dtobito SIMILAR TO '[0-9]{7,8}' THEN try_strptime(lpad(dtobito, 8, '0'), '%d%m%Y')
                WHEN dtobito SIMILAR TO '[0-9]{2}/[0-9]{2}/[0-9]{4}' THEN try_strptime(dtobito, '%d/%m/%Y')
                WHEN dtobito SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN try_strptime(dtobito, '%Y-%m-%d')
            END::DATE AS day,
            replace(translate(causabas, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '.', '') AS code,
            ${grams} AS grams
        FROM stripped
    ),
    repaired AS (
        SELECT
            sistema, numerodo, received_at,
            CASE WHEN year(day) >= 1900 THEN day END AS death_date,
            CASE
                WHEN codmunres SIMILAR TO '[0-9]{6,7}' AND codmunres[:6] IN (SELECT res_codigo_adotado FROM births)
                THEN codmunres[:6]
            END AS codmunres,
            CASE
                WHEN code IN (SELECT subcat FROM icd_subcategories) THEN code
                WHEN code[:3] IN (SELECT cat FROM icd_categories) THEN code[:3]
            END AS causabas,
            CASE WHEN grams > 0 AND grams < 9999 THEN grams END AS peso,
            racacor, gestacao, semagestac, idade
        FROM parsed
    )
SELECT
    sistema, numerodo, count(*) AS receipts,
    any_value(death_date ORDER BY received_at DESC, death_date) AS death_date,
    any_value(codmunres ORDER BY received_at DESC, codmunres) AS codmunres,
    any_value(causabas ORDER BY received_at DESC, causabas) AS causabas,
    any_value(peso ORDER BY received_at DESC, peso) AS peso,
    any_value(racacor ORDER BY received_at DESC, racacor) AS racacor,
    any_value(gestacao ORDER BY received_at DESC, gestacao) AS gestacao,
    any_value(semagestac ORDER BY received_at DESC, semagestac) AS semagestac,
    any_value(idade ORDER BY received_at DESC, idade) AS idade
FROM repaired
GROUP BY sistema, numerodo
