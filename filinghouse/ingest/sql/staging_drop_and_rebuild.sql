SELECT
    fiscal_year,
    count(*) FILTER (NOT rebuilt) AS rows_before,
    count(*) FILTER (rebuilt) AS rows_after,
    count(*) FILTER (rebuilt AND audited = 'Jah') AS audited_after,
    count(DISTINCT source_file) FILTER (rebuilt) AS files_after
FROM (
    SELECT *, false AS rebuilt FROM report_general_data
    UNION ALL BY NAME
    SELECT *, true AS rebuilt FROM ($load_report_general)
)
GROUP BY fiscal_year
