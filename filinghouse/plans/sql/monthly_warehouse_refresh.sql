WITH general AS ($general_after_delivery), financial AS ($financial_after_delivery), tax AS ($tax_after_delivery)
SELECT * FROM (
    -- The models are stated over the staging names, so here those names mean the new contents.
    WITH report_general_data AS (FROM general), report_financial_data AS (FROM financial), tax_data AS (FROM tax)
    SELECT
        'report_general_data' AS table_name, count(*) AS row_count, NULL::BIGINT AS amount_total,
        count(*) FILTER (audited = 'Jah') AS audited_rows
    FROM general
    UNION ALL SELECT 'report_financial_data', count(*), cast(sum(element_value) AS BIGINT), NULL FROM financial
    UNION ALL SELECT 'tax_data', count(*), cast(sum(revenue) AS BIGINT), NULL FROM tax
    UNION ALL SELECT 'date_dim', count(*), NULL, NULL FROM ($calendar_days)
    UNION ALL SELECT 'entity_dim', count(*), NULL, NULL FROM ($entity_attributes)
    UNION ALL SELECT 'fy_report_dim', count(*), NULL, count(*) FILTER (audited) FROM ($report_dim_rows)
    UNION ALL SELECT 'financial_performance_fact', count(*), cast(sum(revenue) AS BIGINT), NULL FROM ($financial_fact_rows)
    UNION ALL SELECT 'tax_fact', count(*), cast(sum(revenue) AS BIGINT), NULL FROM ($tax_fact_rows)
)
