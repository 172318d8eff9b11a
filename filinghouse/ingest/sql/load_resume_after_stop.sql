SELECT
    source_file, year, data_lines, row_count AS loaded_rows,
    data_lines - row_count AS rejected_lines, amount_total AS value_total
FROM ($delivered_file_totals)
WHERE feed = 'report_financial_data'
