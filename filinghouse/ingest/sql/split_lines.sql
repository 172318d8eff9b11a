-- The data lines of well-named files. A line has fields if its quoting is sound, which is when
-- the fields found in it make up the whole line.
WITH lines AS (
    SELECT *, CASE feed WHEN 'tax_data' THEN ';' ELSE ',' END AS sep
    FROM feed_lines JOIN ($feed_file_manifest) USING (object_key)
    WHERE status = 'ready' AND line_no > 1 AND replace(line_text, ' ', '') <> ''
), cut AS (
    SELECT *, CASE sep
        WHEN ',' THEN regexp_extract_all(line_text || sep, '("([^"]|"")*"|[^",][^,]*|),')
        ELSE regexp_extract_all(line_text || sep, '("([^"]|"")*"|[^";][^;]*|);')
    END AS pieces
    FROM lines
)
SELECT
    object_key, line_no, line_text, feed, year, quarter,
    CASE WHEN array_to_string(pieces, '') = line_text || sep THEN [
        nullif(CASE WHEN p[1] = '"' THEN replace(p[2:-3], '""', '"') ELSE p[1:-2] END, '')
        FOR p IN pieces
    ] END AS texts
FROM cut
