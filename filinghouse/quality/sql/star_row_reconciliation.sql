WITH units AS (
    SELECT report_id, (
        SELECT count(reg_code) FROM report_general_data g WHERE g.report_id = f.report_id
    ) AS matches
    FROM (SELECT DISTINCT report_id FROM report_financial_data) f
)
SELECT
    'financial_performance_fact' AS model,
    count(*) AS source_units,
    count(*) - count(report_id) AS null_key_units,
    count(report_id) FILTER (matches = 0) AS unmatched_units,
    coalesce(sum(matches - 1) FILTER (matches > 0), 0)::BIGINT AS extra_rows,
    (SELECT count(*) FROM ($financial_fact_rows)) AS model_rows
FROM units
UNION ALL
SELECT 'fy_report_dim', count(*), count(*) - count(reg_code), 0, 0, (SELECT count(*) FROM ($report_dim_rows))
FROM report_general_data
UNION ALL
SELECT 'tax_fact', count(*), count(*) - count(reg_code), 0, 0, (SELECT count(*) FROM ($tax_fact_rows))
FROM tax_data
