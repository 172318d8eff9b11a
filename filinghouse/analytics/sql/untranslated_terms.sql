WITH cells AS (
    SELECT 'report_general_data' AS feed, column_name, source_term
    FROM report_general_data UNPIVOT (source_term FOR column_name IN (
        legal_form, status, consolidated, audited, report_category, min_category, audit_type,
        audit_decision
    ))
    UNION ALL
    SELECT 'tax_data', column_name, source_term
    FROM tax_data UNPIVOT (source_term FOR column_name IN (entity_type, sales_tax_reg, emtak_field))
), missing AS (
    SELECT *, count(*) AS row_count FROM cells ANTI JOIN term_glossary USING (source_term) GROUP BY ALL
)
SELECT *, (
    SELECT min(english_term)
    FROM term_glossary known
    WHERE lower(trim(known.source_term, ' ')) = lower(trim(missing.source_term, ' '))
) AS suggestion
FROM missing
