WITH years AS (
    SELECT
        fiscal_year,
        (SELECT count(*) FROM ($filings) WHERE audited AND fiscal_year = 2017) AS capacity,
        list(revenue ORDER BY revenue DESC) AS revenues
    FROM ($described_filings)
    WHERE revenue IS NOT NULL
    GROUP BY fiscal_year
), limited AS (
    SELECT *, revenues[capacity + 1] AS revenue_limit FROM years
)
SELECT
    fiscal_year, capacity, len(revenues) AS filings, revenue_limit,
    len([r FOR r IN revenues IF revenue_limit IS NULL OR r > revenue_limit]) AS over_filings
FROM limited
