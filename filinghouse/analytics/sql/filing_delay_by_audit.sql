WITH delays AS (
    SELECT
        fiscal_year,
        bool_or(audited IS NOT DISTINCT FROM 'Jah') AS audited,
        min(submission_date - period_end) AS delay
    FROM report_general_data
    WHERE reg_code IS NOT NULL AND fiscal_year IS NOT NULL
    GROUP BY reg_code, fiscal_year
)
SELECT
    fiscal_year,
    audited,
    count(*) AS filings,
    count(delay) AS dated_filings,
    avg(delay) AS mean_days,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2]::INT AS median_days,
    list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10]::INT AS p90_days,
    count(*) FILTER (delay > 183) AS late_filings
FROM delays
GROUP BY fiscal_year, audited
