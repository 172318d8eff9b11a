WITH quarters AS (
    SELECT * FROM ($quarterly_revenue) WHERE revenue IS NOT NULL
), usual AS (
    SELECT reg_code, median(revenue)::DOUBLE AS median_revenue, count(*) AS quarters_seen
    FROM quarters
    GROUP BY reg_code
)
SELECT *, revenue / median_revenue AS ratio
FROM quarters JOIN usual USING (reg_code)
WHERE quarters_seen >= 6 AND median_revenue > 0 AND revenue > 10 * median_revenue
