WITH shares AS (
    SELECT
        emtak, fiscal_year, count(*) AS filings, count(*) FILTER (audited) AS audited_filings,
        audited_filings / filings AS audited_share
    FROM ($filings) LEFT JOIN ($latest_tax_rows) USING (reg_code)
    WHERE fiscal_year BETWEEN 2016 AND 2023
    GROUP BY emtak, fiscal_year
), changes AS (
    SELECT
        b.emtak,
        b.audited_share - a.audited_share AS period_change,
        rank() OVER (ORDER BY round(b.audited_share - a.audited_share, 9) DESC)::INT AS impact_rank
    FROM shares a JOIN shares b ON a.emtak IS NOT DISTINCT FROM b.emtak
    WHERE a.fiscal_year = 2016 AND b.fiscal_year = 2023
)
SELECT s.*, period_change, impact_rank
FROM shares s LEFT JOIN changes c ON c.emtak IS NOT DISTINCT FROM s.emtak
