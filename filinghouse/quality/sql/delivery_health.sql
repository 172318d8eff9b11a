WITH files AS (
    SELECT
        feed,
        source_file,
        data_lines,
        data_lines - row_count AS rejected_lines,
        row_count AS delivered_rows,
        coalesce(staged, 0) AS staged_rows
    FROM ($delivered_file_totals)
    LEFT JOIN (SELECT feed, source_file, count(*) AS staged FROM ($staged_rows) GROUP BY ALL)
        USING (feed, source_file)
)
SELECT *, CASE
    WHEN rejected_lines * 100 > data_lines * 5 THEN 'damaged'
    WHEN delivered_rows = 0 AND staged_rows > 0 THEN 'emptied'
    WHEN delivered_rows * 100 < staged_rows * 90 THEN 'shrunk'
    ELSE 'sound'
END AS finding
FROM files
