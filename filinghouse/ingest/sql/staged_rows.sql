-- The rows of all three staging tables, reduced to what control totals need.
SELECT
    'report_general_data' AS feed, source_file, fiscal_year AS period_year, report_id AS business_key,
    NULL::BIGINT AS amount, submission_date IS NULL AS lacks_value
FROM report_general_data
UNION ALL
SELECT 'report_financial_data', source_file, year, report_id, element_value, element_value IS NULL
FROM report_financial_data
UNION ALL
SELECT 'tax_data', source_file, year, reg_code, revenue, revenue IS NULL FROM tax_data
