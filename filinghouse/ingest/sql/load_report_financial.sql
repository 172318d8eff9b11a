SELECT
    texts[1] AS report_id, texts[2] AS table_type, texts[3] AS element_est,
    texts[4] AS element_eng, euros[5] AS element_value, year, object_key AS source_file
FROM ($judged_lines)
WHERE feed = 'report_financial_data' AND reason IS NULL
