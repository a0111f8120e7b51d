WITH entries AS (
    SELECT sistema, ano, 1 AS received, kept::INTEGER AS kept, 0 AS in_facts, 0 AS selectable
    FROM ${classified_certificates}
    UNION ALL
    SELECT
        CASE WHEN tipo_do_obito = 'Fetais' THEN 'SIM-DOFET' ELSE 'SIM-DOINF' END, ano, 0, 0, obitos,
        CASE WHEN tipo_do_obito IS NOT NULL AND racacor IS NOT NULL AND ${in_a_region} THEN obitos ELSE 0 END
    FROM ${facts}
)
SELECT sistema, ano, sum(COLUMNS(* EXCLUDE (sistema, ano)))::BIGINT FROM entries GROUP BY sistema, ano
