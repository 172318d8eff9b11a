SELECT
    ['activity_year', 'activity', 'year', 'all'][grouping(emtak_field, year) + 1] AS grain,
    emtak_field,
    year,
    count(*) AS row_count,
    count(DISTINCT reg_code) AS taxpayers
FROM tax_data
WHERE reg_code IS NOT NULL
GROUP BY CUBE (emtak_field, year)
HAVING count(*) > 0
