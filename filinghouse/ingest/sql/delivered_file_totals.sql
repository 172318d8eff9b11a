SELECT
    f.source_file, f.feed, f.year, f.quarter,
    count(line_no) AS data_lines,
    count(line_no) FILTER (reason IS NULL) AS row_count,
    cast(
        sum(CASE f.feed WHEN 'report_financial_data' THEN euros[5] WHEN 'tax_data' THEN euros[9] END)
        FILTER (reason IS NULL) AS BIGINT
    ) AS amount_total
FROM ($ready_files) f LEFT JOIN ($judged_lines) l ON l.object_key = f.source_file
GROUP BY ALL
