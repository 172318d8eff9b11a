-- Each filing with its largest revenue and assets, and its entity's latest name and activity.
WITH figures AS (
    SELECT
        reg_code,
        fiscal_year,
        max(element_value) FILTER (element_eng = 'Revenue') AS revenue,
        max(element_value) FILTER (element_eng = 'Assets') AS assets
    FROM (SELECT DISTINCT report_id, reg_code, fiscal_year FROM report_general_data)
    JOIN (
        SELECT report_id, element_eng, max(element_value) AS element_value
        FROM report_financial_data
        GROUP BY ALL
    ) USING (report_id)
    GROUP BY ALL
)
SELECT reg_code, fiscal_year, audited, revenue, assets, name, emtak
FROM ($filings)
LEFT JOIN figures USING (reg_code, fiscal_year)
LEFT JOIN ($latest_tax_rows) USING (reg_code)
