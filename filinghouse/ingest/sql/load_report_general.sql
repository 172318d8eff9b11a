SELECT
    texts[1] AS report_id, texts[2] AS filled_report_id, texts[3] AS reg_code,
    texts[4] AS legal_form, texts[5] AS status, ints[6] AS fiscal_year, texts[7] AS consolidated,
    dates[8] AS period_start, dates[9] AS period_end, dates[10] AS submission_date,
    texts[11] AS audited, texts[12] AS report_category, texts[13] AS min_category,
    texts[14] AS audit_type, texts[15] AS audit_decision, texts[16] AS modification_main,
    texts[17] AS modification_other, texts[18] AS modification_cont, object_key AS source_file
FROM ($judged_lines)
WHERE feed = 'report_general_data' AND reason IS NULL
