WITH years AS (
    SELECT
        fiscal_year,
        count(*) AS filing_entities,
        count(*) FILTER (audited) AS audited_entities,
        audited_entities / filing_entities AS audited_share
    FROM ($filings)
    WHERE fiscal_year BETWEEN 2016 AND 2023
    GROUP BY fiscal_year
)
SELECT
    y.*,
    y.audited_entities - p.audited_entities AS audited_change,
    y.audited_share - p.audited_share AS share_change
FROM years y LEFT JOIN years p ON p.fiscal_year = y.fiscal_year - 1
