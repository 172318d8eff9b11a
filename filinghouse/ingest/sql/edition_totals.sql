-- The totals of each well-named file of each delivery. To judge all deliveries as one, each key
-- gets its delivery's number as a folder, and a lone quote stands for a line that is not UTF-8.
WITH all_lines AS (
    SELECT 1 AS delivery_no, object_key, line_no, line_text FROM feed_lines
    UNION ALL
    SELECT delivery_no, object_key, line_no, coalesce(rtrim(try(decode(line_bytes)), e'\r\n'), '"')
    FROM landing_lines
)
SELECT * FROM (
    WITH feed_lines AS (
        SELECT regexp_replace(object_key, '/', '/' || delivery_no || '/') AS object_key, line_no, line_text
        FROM all_lines
    )
    SELECT
        string_split(source_file, '/')[2]::INT AS delivery_no,
        * REPLACE (regexp_replace(source_file, '/\d+/', '/') AS source_file)
    FROM ($delivered_file_totals)
)
