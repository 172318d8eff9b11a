SELECT
    report_id,
    element_eng,
    count(*) AS row_count,
    count(DISTINCT element_value) AS distinct_values,
    min(element_value) AS smallest,
    max(element_value) AS largest,
    count(DISTINCT table_type) AS statements,
    first(element_value ORDER BY year DESC, element_value DESC) AS newest_value,
    newest_value <> largest AS outdated
FROM report_financial_data
WHERE report_id IS NOT NULL AND element_eng IS NOT NULL AND element_value IS NOT NULL
GROUP BY report_id, element_eng
HAVING distinct_values > 1
