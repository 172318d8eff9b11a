-- The tax fact without its surrogate key, whose order is free.
SELECT
    entity_id,
    CASE WHEN (year, quarter) BETWEEN (2000, 1) AND (2100, 1)
        THEN make_date(year, 3 * quarter - 2, 1) - DATE '1999-12-31' END AS date_id,
    year, quarter, state_taxes, employee_taxes AS labour_taxes, revenue, employees AS nr_employees,
    reg_code
FROM tax_data JOIN ($numbered_entities) USING (reg_code)
