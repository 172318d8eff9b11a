SELECT
    'tax_data' AS feed, reg_code AS business_key, year, quarter,
    count(*) AS row_count,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (source_file)))) AS variants,
    count(DISTINCT source_file) AS file_count
FROM tax_data
WHERE reg_code IS NOT NULL
GROUP BY reg_code, year, quarter
HAVING count(*) > 1
UNION ALL
SELECT
    'report_general_data', report_id, NULL, NULL,
    count(*), count(DISTINCT row(*COLUMNS(* EXCLUDE (source_file)))), count(DISTINCT source_file)
FROM report_general_data
WHERE report_id IS NOT NULL
GROUP BY report_id
HAVING count(*) > 1
