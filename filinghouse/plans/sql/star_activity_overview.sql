WITH reported AS (
    SELECT
        CASE WHEN fiscal_year_id IS NOT NULL THEN fiscal_year END AS year,
        reg_code, emtak, bool_or(audited) AS audited, max(revenue) AS reported_revenue
    FROM ($report_dim_rows)
    LEFT JOIN ($report_figures) ON report_id = fy_report_id
    LEFT JOIN ($latest_tax_rows) USING (reg_code)
    GROUP BY ALL
), declared AS (
    SELECT
        CASE WHEN date_id IS NOT NULL THEN t.year END AS year,
        emtak, reg_code AS taxpayer, revenue, state_taxes, labour_taxes
    FROM ($tax_fact_rows) t JOIN ($latest_tax_rows) USING (reg_code)
)
SELECT
    year,
    emtak,
    count(audited) AS filing_entities,
    count(*) FILTER (audited) AS audited_entities,
    sum(reported_revenue)::BIGINT AS reported_revenue,
    count(DISTINCT taxpayer) AS taxpayers,
    sum(revenue)::BIGINT AS tax_revenue,
    sum(state_taxes)::BIGINT AS state_taxes,
    sum(labour_taxes)::BIGINT AS labour_taxes
FROM (FROM reported UNION ALL BY NAME FROM declared)
GROUP BY year, emtak
