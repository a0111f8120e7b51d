WITH
    store AS MATERIALIZED ${monthly_refresh},
    products AS (
        SELECT 'municipality_choices' AS product, *
        FROM ${municipality_choices facts=stored_facts}
        UNION ALL BY NAME
        SELECT 'selection_availability' AS product, *
        FROM ${selection_availability facts=stored_facts}
        UNION ALL BY NAME
        SELECT 'selection_totals' AS product, *
        FROM ${selection_totals facts=stored_facts}
        UNION ALL BY NAME
        SELECT 'icd_report_national' AS product, *
        FROM ${icd_report_national facts=stored_facts}
        UNION ALL BY NAME
        SELECT 'main_cause_report_national' AS product, *
        FROM ${main_cause_report_national facts=stored_facts}
        UNION ALL BY NAME
        SELECT 'icd_reports_all_states' AS product, *
        FROM ${icd_reports_all_states facts=stored_facts}
        UNION ALL BY NAME
        SELECT 'share_comparison_all_municipalities' AS product, *
        FROM ${share_comparison_all_municipalities facts=stored_facts}
        UNION ALL BY NAME
        SELECT 'stacked_chart_series' AS product, *
        FROM ${stacked_chart_series facts=stored_facts}
        UNION ALL BY NAME
        SELECT 'export_state_files' AS product, *
        FROM ${export_state_files facts=stored_facts}
        UNION ALL BY NAME
        SELECT 'export_municipal_files' AS product, *
        FROM ${export_municipal_files facts=stored_facts}
    )
SELECT
    product, ano, count(*) AS n_rows, sum(obitos)::BIGINT AS obitos,
    count(*) FILTER (obitos = 0 OR porc_obitos = 0) AS n_zero,
    (SELECT max(released_on) FROM death_updates) AS released_on
FROM products
GROUP BY product, ano
