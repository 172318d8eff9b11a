WITH running AS (
    SELECT
        reg_code,
        year,
        quarter AS alert_quarter,
        (sum(coalesce(revenue, 0)) OVER (PARTITION BY reg_code, year ORDER BY quarter))::BIGINT
            AS revenue_at_alert,
        (sum(coalesce(revenue, 0)) OVER (PARTITION BY reg_code, year))::BIGINT AS year_revenue
    FROM ($quarterly_revenue)
)
SELECT DISTINCT ON (reg_code, year) *, alert_quarter <= 3 AS early
FROM running
WHERE revenue_at_alert > 2000000
ORDER BY alert_quarter
