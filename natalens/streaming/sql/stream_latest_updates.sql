SELECT
    sistema, numerodo, update_id, acao, changed_at, released_on,
    dtobito, codmunres, causabas, peso, racacor, gestacao, semagestac, idade
FROM death_updates
QUALIFY row_number() OVER (PARTITION BY sistema, numerodo ORDER BY changed_at DESC, update_id DESC) = 1
