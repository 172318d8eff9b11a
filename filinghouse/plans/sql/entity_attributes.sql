SELECT reg_code, legal_form, status, name, type, emtak
FROM ($latest_reports) FULL JOIN ($latest_tax_rows) USING (reg_code)
