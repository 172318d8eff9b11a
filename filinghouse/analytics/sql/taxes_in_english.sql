SELECT
    t.* EXCLUDE (source_file) REPLACE (
        coalesce(a.english_term, entity_type) AS entity_type,
        coalesce(b.english_term, sales_tax_reg) AS sales_tax_reg,
        coalesce(c.english_term, emtak_field) AS emtak_field
    ),
    (
        list_count([t.entity_type, t.sales_tax_reg, t.emtak_field])
        - list_count([a.english_term, b.english_term, c.english_term])
    )::INT AS untranslated
FROM tax_data t
LEFT JOIN term_glossary a ON a.source_term = t.entity_type
LEFT JOIN term_glossary b ON b.source_term = t.sales_tax_reg
LEFT JOIN term_glossary c ON c.source_term = t.emtak_field
