SELECT object_key, line_no, feed, string_split(object_key, '/')[-1] AS file_name, line_text
FROM feed_lines JOIN ($feed_file_manifest) USING (object_key)
WHERE feed IS NOT NULL
