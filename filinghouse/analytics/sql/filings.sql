SELECT reg_code, fiscal_year, bool_or(audited IS NOT DISTINCT FROM 'Jah') AS audited
FROM report_general_data
WHERE reg_code IS NOT NULL AND fiscal_year IS NOT NULL
GROUP BY ALL
