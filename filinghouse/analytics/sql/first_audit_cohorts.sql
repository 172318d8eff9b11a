WITH members AS (
    SELECT reg_code, min(fiscal_year) AS cohort_year FROM ($filings) WHERE audited GROUP BY reg_code
), cohorts AS (
    SELECT cohort_year, count(*) AS cohort_size FROM members GROUP BY cohort_year
)
SELECT
    cohort_year,
    fiscal_year,
    cohort_size,
    count(*) AS filing_entities,
    count(*) FILTER (audited) AS audited_entities,
    audited_entities / cohort_size AS retention
FROM ($filings) JOIN members USING (reg_code) JOIN cohorts USING (cohort_year)
WHERE fiscal_year >= cohort_year
GROUP BY cohort_year, fiscal_year, cohort_size
