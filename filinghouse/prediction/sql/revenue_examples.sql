-- The entity-years that the revenue forecast learns from or is measured on.
WITH early AS (
    SELECT reg_code, year, sum(revenue)::BIGINT AS early_revenue FROM tax_data WHERE quarter <= 3 GROUP BY ALL
), reported AS (
    SELECT reg_code, fiscal_year AS year, max(revenue) AS reported_revenue
    FROM report_general_data JOIN ($report_figures) USING (report_id)
    WHERE period_end = try_cast(fiscal_year || '-12-31' AS DATE)
    GROUP BY ALL
)
SELECT * FROM early JOIN reported USING (reg_code, year) WHERE early_revenue > 0 AND reported_revenue > 0
