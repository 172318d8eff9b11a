SELECT
    report_id AS fy_report_id, reg_code, fiscal_year, audited IS NOT DISTINCT FROM 'Jah' AS audited,
    name, emtak, revenue, profit_loss, assets, equity,
    CASE WHEN revenue > 0 THEN profit_loss / revenue END AS profit_margin,
    CASE WHEN assets > 0 THEN equity / assets END AS equity_ratio
FROM report_general_data
LEFT JOIN ($report_figures) USING (report_id)
LEFT JOIN ($latest_tax_rows) USING (reg_code)
WHERE reg_code IS NOT NULL
