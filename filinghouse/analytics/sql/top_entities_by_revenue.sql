SELECT
    emtak,
    fiscal_year,
    row_number() OVER (PARTITION BY emtak, fiscal_year ORDER BY revenue DESC, reg_code)::INT AS place,
    reg_code, name, revenue, audited,
    revenue / sum(revenue) OVER (PARTITION BY emtak, fiscal_year) AS revenue_share
FROM ($described_filings)
WHERE revenue > 0
QUALIFY place <= 10
