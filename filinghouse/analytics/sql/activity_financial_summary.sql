WITH earning AS (SELECT * FROM ($described_filings) WHERE revenue IS NOT NULL)
SELECT
    f.emtak,
    f.fiscal_year,
    count(*) AS filings,
    sum(f.revenue)::BIGINT AS total_revenue,
    median(f.revenue)::DOUBLE AS median_revenue,
    count(p.revenue) AS continuing,
    sum(f.revenue) FILTER (p.revenue IS NOT NULL) / sum(p.revenue) - 1 AS growth
FROM earning f
LEFT JOIN earning p ON p.reg_code = f.reg_code AND p.fiscal_year = f.fiscal_year::BIGINT - 1 AND p.revenue > 0
GROUP BY ALL
