SELECT * FROM tax_data
WHERE source_file NOT IN (SELECT source_file FROM ($ready_files) WHERE feed = 'tax_data')
UNION ALL BY NAME
SELECT * FROM ($load_tax)
