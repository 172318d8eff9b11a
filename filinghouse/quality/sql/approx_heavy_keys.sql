WITH watched (feed, business_key) AS (
    SELECT 'report_general_data', reg_code FROM report_general_data
    UNION ALL SELECT 'report_financial_data', report_id FROM report_financial_data
    UNION ALL SELECT 'tax_data', reg_code FROM tax_data
)
SELECT
    feed,
    business_key,
    (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows,
    count(*) AS estimated_rows
FROM watched
WHERE business_key IS NOT NULL
GROUP BY feed, business_key
QUALIFY 100 * estimated_rows >= feed_rows
