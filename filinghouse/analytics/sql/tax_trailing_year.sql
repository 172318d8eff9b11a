WITH quarters AS (
    SELECT *, year * 4 + quarter AS number FROM ($quarterly_revenue)
), spans AS (
    SELECT
        q.reg_code, q.year, q.quarter, q.revenue,
        count(*) FILTER (q.number - e.number < 4) AS trailing_quarters,
        sum(e.revenue) FILTER (q.number - e.number < 4)::BIGINT AS trailing_revenue,
        max(e.revenue) FILTER (q.number - e.number = 4) AS revenue_year_ago
    FROM quarters q JOIN quarters e ON e.reg_code = q.reg_code AND q.number - e.number BETWEEN 0 AND 4
    GROUP BY ALL
)
SELECT *, CASE WHEN revenue_year_ago > 0 THEN (revenue - revenue_year_ago) / revenue_year_ago END AS growth
FROM spans
