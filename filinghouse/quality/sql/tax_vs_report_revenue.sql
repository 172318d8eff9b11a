WITH reports AS (
    SELECT DISTINCT report_id, reg_code, period_start, period_end, revenue AS report_revenue
    FROM report_general_data JOIN ($report_figures) USING (report_id)
    WHERE reg_code IS NOT NULL AND period_start IS NOT NULL AND period_end IS NOT NULL AND revenue IS NOT NULL
), declared AS (
    SELECT r.*, count(DISTINCT year * 4 + quarter) AS quarters_seen, sum(revenue)::BIGINT AS tax_revenue
    FROM reports r
    LEFT JOIN tax_data t
        ON t.reg_code = r.reg_code
        AND make_date(year, 3 * quarter - 2, 1) >= period_start
        AND last_day(make_date(year, 3 * quarter, 1)) <= period_end
    GROUP BY ALL
)
SELECT *, report_revenue - tax_revenue AS difference, 10 * abs(difference::HUGEINT) <= abs(report_revenue) AS agrees
FROM declared
