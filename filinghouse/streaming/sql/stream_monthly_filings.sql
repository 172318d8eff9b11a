WITH sent AS (
    SELECT
        submission_date,
        bool_or(audited = 'Jah') AS audited,
        bool_or(submission_date - period_end > 183) AS late
    FROM report_general_data
    WHERE report_id IS NOT NULL AND submission_date IS NOT NULL
    GROUP BY report_id, submission_date
)
SELECT
    date_trunc('month', submission_date)::DATE AS month_start,
    count(*) AS submissions,
    count(*) FILTER (audited) AS audited_submissions,
    count(*) FILTER (late) AS late_submissions
FROM sent
GROUP BY ALL
