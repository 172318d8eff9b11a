SELECT
    report_id AS fy_report_id,
    entity_id,
    CASE WHEN fiscal_year BETWEEN 2000 AND 2100
        THEN make_date(fiscal_year, 1, 1) - DATE '1999-12-31' END AS fiscal_year_id,
    fiscal_year, period_start, period_end, submission_date,
    audited IS NOT DISTINCT FROM 'Jah' AS audited,
    audit_type, audit_decision, reg_code
FROM report_general_data JOIN ($numbered_entities) USING (reg_code)
