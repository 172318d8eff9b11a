SELECT * FROM tax_data
UNION ALL BY NAME
SELECT * FROM ($load_tax)
