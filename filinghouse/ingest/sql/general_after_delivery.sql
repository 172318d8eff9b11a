SELECT * FROM report_general_data
WHERE source_file NOT IN (SELECT source_file FROM ($ready_files) WHERE feed = 'report_general_data')
UNION ALL BY NAME
SELECT * FROM ($load_report_general)
