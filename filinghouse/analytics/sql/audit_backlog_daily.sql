WITH cases AS (
    SELECT period_end, min(submission_date) AS closed_on
    FROM report_general_data
    WHERE audited = 'Jah' AND reg_code IS NOT NULL
    GROUP BY reg_code, period_end
)
SELECT
    full_date,
    count(*) AS open_cases,
    count(*) FILTER (closed_on = full_date) AS closed_cases,
    count(*) FILTER (full_date - period_end > 183) AS overdue_cases
FROM ($calendar_days) JOIN cases ON full_date > period_end AND full_date <= closed_on
GROUP BY full_date
