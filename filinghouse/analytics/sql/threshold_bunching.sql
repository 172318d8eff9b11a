WITH sized AS ($described_filings), placed AS (
    SELECT 'revenue' AS measure, revenue // 100000 AS step, audited FROM sized
    UNION ALL SELECT 'assets', assets // 75000, audited FROM sized
    UNION ALL SELECT unnest(['revenue', 'assets']), range, NULL FROM range(41)
)
SELECT
    measure,
    least(greatest(step, 0), 40)::INT AS band,
    count(audited) AS filings,
    count(*) FILTER (audited) AS audited_filings,
    audited_filings / nullif(filings, 0) AS audited_share
FROM placed
WHERE step IS NOT NULL
GROUP BY measure, band
