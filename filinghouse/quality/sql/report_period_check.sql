WITH periods AS (
    SELECT DISTINCT reg_code, period_start, period_end FROM report_general_data WHERE reg_code IS NOT NULL
), covered AS (
    SELECT *, max(period_end) OVER (
        PARTITION BY reg_code ORDER BY period_start, period_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until
    FROM periods
    WHERE period_end >= period_start
)
SELECT
    reg_code, period_start, period_end, 'overlap' AS problem, covered_until,
    (least(period_end, covered_until) - period_start + 1)::INT AS days_off
FROM covered
WHERE period_start <= covered_until
UNION ALL
SELECT reg_code, period_start, period_end, 'gap', covered_until, (period_start - covered_until - 1)::INT
FROM covered
WHERE period_start > covered_until + 1
UNION ALL
SELECT *, 'reversed', NULL, NULL FROM periods WHERE period_end < period_start
