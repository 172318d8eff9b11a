SELECT DISTINCT ON (reg_code) reg_code, legal_form, status, submission_date
FROM report_general_data
ORDER BY submission_date DESC NULLS LAST, report_id DESC NULLS LAST, legal_form DESC NULLS LAST,
    status DESC NULLS LAST
