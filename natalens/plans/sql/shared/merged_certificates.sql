-- The certificates after the updates in the including statement's `applied`.
WITH winners AS (
    SELECT * FROM applied
    QUALIFY row_number() OVER (PARTITION BY sistema, numerodo ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT sistema, numerodo, update_id, dtobito, codmunres, causabas, peso, racacor, gestacao, semagestac, idade
FROM (
    SELECT * FROM ${certificates} ANTI JOIN winners USING (sistema, numerodo)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE acao <> 'E'
)
