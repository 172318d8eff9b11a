SELECT source_file, feed, year, quarter, row_count, amount_total
FROM ($delivered_file_totals)
WHERE row_count > 0
