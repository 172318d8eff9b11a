SELECT
    texts[1] AS reg_code, texts[2] AS entity_name, texts[3] AS entity_type,
    texts[4] AS sales_tax_reg, texts[5] AS emtak_field, ints[6] AS county,
    euros[7] AS state_taxes, euros[8] AS employee_taxes, euros[9] AS revenue,
    ints[10] AS employees, year, quarter, object_key AS source_file
FROM ($judged_lines)
WHERE feed = 'tax_data' AND reason IS NULL
