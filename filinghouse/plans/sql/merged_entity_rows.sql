-- The entity dimension after a delivery is merged in, without its ids, whose order is free.
WITH general AS (FROM report_general_data UNION ALL BY NAME FROM ($load_report_general)),
tax AS ($staging_append),
earlier AS ($entity_attributes),
later AS (
    WITH report_general_data AS (FROM general), tax_data AS (FROM tax)
    SELECT * FROM ($entity_attributes)
)
SELECT later.*, CASE
    WHEN earlier.reg_code IS NULL THEN 'inserted'
    WHEN earlier IS DISTINCT FROM later THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM later LEFT JOIN earlier ON earlier.reg_code = later.reg_code
WHERE later.reg_code IS NOT NULL
