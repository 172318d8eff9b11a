WITH judged AS (
    SELECT *, CASE
        WHEN revenue > 2000000 AND assets > 1500000 THEN 'both'
        WHEN revenue > 2000000 THEN 'revenue'
        WHEN assets > 1500000 THEN 'assets'
    END AS reason
    FROM ($described_filings)
)
SELECT
    f.reg_code, f.fiscal_year, f.revenue, f.assets, f.reason,
    CASE WHEN p.reg_code IS NOT NULL THEN p.reason IS NOT NULL END AS previous_over,
    p.audited AS previous_audited
FROM judged f LEFT JOIN judged p ON p.reg_code = f.reg_code AND p.fiscal_year = f.fiscal_year::BIGINT - 1
WHERE f.reason IS NOT NULL AND NOT f.audited
