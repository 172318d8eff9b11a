SELECT DISTINCT ON (reg_code)
    reg_code, entity_name AS name, entity_type AS type, emtak_field AS emtak, year, quarter
FROM tax_data
ORDER BY year DESC, quarter DESC, entity_name DESC NULLS LAST, entity_type DESC NULLS LAST,
    emtak_field DESC NULLS LAST
