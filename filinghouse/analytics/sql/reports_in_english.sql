WITH coded AS (
    SELECT
        report_id, reg_code, fiscal_year,
        [legal_form, status, consolidated, audited, report_category, min_category, audit_type, audit_decision]
            AS terms,
        (SELECT map(list(source_term), list(english_term)) FROM term_glossary) AS glossary
    FROM report_general_data
), translated AS (
    SELECT *, [coalesce(glossary[t], t) FOR t IN terms] AS english FROM coded
)
SELECT
    report_id, reg_code, fiscal_year,
    english[1] AS legal_form, english[2] AS status, english[3] AS consolidated, english[4] AS audited,
    english[5] AS report_category, english[6] AS min_category, english[7] AS audit_type,
    english[8] AS audit_decision,
    len([t FOR t IN terms IF t IS NOT NULL AND glossary[t] IS NULL])::INT AS untranslated
FROM translated
