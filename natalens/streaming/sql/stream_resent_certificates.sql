SELECT
    numerodo, count(*) AS receipts,
    count(DISTINCT (dtobito, codmunres, causabas, peso, racacor, gestacao, semagestac)) AS versions,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM fetal_deaths
GROUP BY numerodo
HAVING count(*) > 1
