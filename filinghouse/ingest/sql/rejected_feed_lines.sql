SELECT object_key, line_no, feed, reason, bad_column, line_text
FROM ($judged_lines)
WHERE reason IS NOT NULL
