WITH labels AS (
    SELECT reg_code, fiscal_year AS year, bool_or(audited IS NOT DISTINCT FROM 'Jah') AS audited
    FROM report_general_data
    WHERE period_end = try_cast(fiscal_year || '-12-31' AS DATE)
    GROUP BY ALL
), measures AS (
    SELECT
        reg_code,
        year,
        quarters_used,
        sum(revenue)::BIGINT AS revenue,
        sum(state_taxes)::BIGINT AS state_taxes,
        sum(employee_taxes)::BIGINT AS labour_taxes,
        avg(employees) AS mean_employees,
        count(DISTINCT quarter) AS quarters_seen
    FROM (SELECT *, unnest([1, 2, 3]) AS quarters_used FROM tax_data)
    WHERE reg_code IS NOT NULL AND quarter <= quarters_used
    GROUP BY ALL
)
SELECT * FROM measures LEFT JOIN labels USING (reg_code, year)
