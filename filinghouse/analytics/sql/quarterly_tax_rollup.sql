SELECT
    CASE grouping(year, quarter, county) WHEN 0 THEN 'county' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
        AS grain,
    year,
    quarter,
    county,
    count(*) AS row_count,
    count(DISTINCT reg_code) AS entities,
    sum(state_taxes)::BIGINT AS state_taxes,
    sum(employee_taxes)::BIGINT AS labour_taxes,
    sum(revenue)::BIGINT AS revenue
FROM tax_data
GROUP BY ROLLUP (year, quarter, county)
HAVING count(*) > 0
