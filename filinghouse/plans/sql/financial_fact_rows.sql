-- The financial fact without its surrogate key, whose order is free.
SELECT report_id AS fy_report_id, f.* EXCLUDE (report_id)
FROM report_general_data JOIN ($report_figures) f USING (report_id)
WHERE reg_code IS NOT NULL
