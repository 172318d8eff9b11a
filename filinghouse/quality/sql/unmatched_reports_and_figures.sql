SELECT
    report_id,
    CASE
        WHEN bool_and(is_figure) THEN 'no_report'
        WHEN NOT bool_or(is_figure) THEN 'no_figures'
        WHEN count(reg_code) = 0 THEN 'no_entity'
    END AS problem,
    count(*) FILTER (NOT is_figure) AS report_rows,
    count(*) FILTER (is_figure) AS figure_rows,
    max(fiscal_year) AS fiscal_year,
    max(year) AS figure_year
FROM (
    SELECT report_id, reg_code, fiscal_year, false AS is_figure FROM report_general_data
    UNION ALL BY NAME
    SELECT report_id, year, true AS is_figure FROM report_financial_data
)
WHERE report_id IS NOT NULL
GROUP BY report_id
HAVING problem IS NOT NULL
