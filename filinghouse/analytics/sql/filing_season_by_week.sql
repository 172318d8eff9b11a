WITH sent AS (
    SELECT submission_date AS day, bool_or(audited = 'Jah') AS audited
    FROM report_general_data
    WHERE report_id IS NOT NULL AND submission_date IS NOT NULL
    GROUP BY report_id, submission_date
), dated AS (
    SELECT *, count(*) OVER (PARTITION BY day) AS that_day FROM sent
)
SELECT
    date_trunc('week', day)::DATE AS week_start,
    isoyear(day)::INT AS iso_year,
    week(day)::INT AS week,
    count(*) AS submissions,
    count(*) FILTER (audited) AS audited_submissions,
    count(*) FILTER (isodow(day) > 5) AS weekend_submissions,
    first(day ORDER BY that_day DESC, day DESC) AS busiest_date,
    max(that_day) AS busiest_date_submissions
FROM dated
GROUP BY ALL
