-- The published labels of the main causes, with the keys that follow from their ranges.
SELECT
    label,
    'principais_' || CASE WHEN label LIKE '(%' THEN lower(label[2:4] || '_' || label[6:8]) ELSE 'outros' END
        AS grupo_principais
FROM (VALUES
    ('(A00-B99) Infecciosas'),
    ('(J00-J99) Respiratórias'),
    ('(P00-P04) Fatores maternos e condições da gravidez, parto e trabalho de parto'),
    ('(P05-P08) Duração da gestação e crescimento fetal'),
    ('(P10-P15) Traumatismo de parto'),
    ('(P20-P29) Transtornos respiratórios e cardiovasculares do período fetal'),
    ('(P35-P39) Infecções do período fetal'),
    ('(P50-P61) Transtornos hemorrágicos e hematológicos'),
    ('(P70-P74) Transtornos endócrinos e metabólicos transitórios'),
    ('(P75-P78) Transtornos do aparelho digestivo'),
    ('(P80-P83) Afecções comprometendo tegumento e regulação térmica '),
    ('(P90-P96) Outros transtornos no período fetal'),
    ('(Q00-Q99) Anomalias congênitas'),
    ('Demais causas')
) AS labels(label)
