SELECT
    reg_code, legal_form, status, submission_date AS last_submission, name, type, emtak,
    year AS tax_year, quarter AS tax_quarter
FROM ($latest_reports) FULL JOIN ($latest_tax_rows) USING (reg_code)
WHERE reg_code IS NOT NULL
