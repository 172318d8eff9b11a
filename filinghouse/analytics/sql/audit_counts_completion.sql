WITH aged AS (
    SELECT
        fiscal_year,
        coalesce(bool_or(audited = 'Jah'), false) AS audited,
        greatest(date_diff('month', make_date(fiscal_year, 12, 1), min(submission_date)), 0) AS age,
        date_diff('month', make_date(fiscal_year, 12, 1), DATE '2024-07-31')::INT AS months_observed
    FROM report_general_data
    WHERE reg_code IS NOT NULL
        AND fiscal_year BETWEEN 2016 AND 2023
        AND submission_date <= DATE '2024-07-31'
    GROUP BY reg_code, fiscal_year
), growths AS (
    SELECT
        audited,
        step,
        coalesce(count(*) FILTER (age <= step + 1) / nullif(count(*) FILTER (age <= step), 0), 1) AS growth
    FROM aged JOIN range(100) AS steps (step) ON step < months_observed
    GROUP BY ALL
), years AS (
    SELECT fiscal_year, audited, months_observed, count(*) AS filed FROM aged GROUP BY ALL
), estimated AS (
    SELECT *, filed * (
        SELECT coalesce(product(growth), 1) FROM growths g
        WHERE g.audited = y.audited AND step >= months_observed
    ) AS expected_final
    FROM years y
)
SELECT *, filed / expected_final AS completeness FROM estimated
