WITH reports AS (
    SELECT report_id, count(*) AS report_rows, bool_or(audited IS NOT DISTINCT FROM 'Jah') AS audited
    FROM report_general_data
    WHERE reg_code IS NOT NULL
    GROUP BY report_id
), figures AS (
    SELECT report_id, count(*) AS figure_rows FROM report_financial_data GROUP BY report_id
)
SELECT report_id AS fy_report_id, report_rows, figure_rows, audited, revenue, profit_loss, equity, assets
FROM reports JOIN figures USING (report_id) JOIN ($report_figures) USING (report_id)
