SELECT fiscal_year, nullif(audited, '') AS audited, count(*) AS report_count
FROM report_general_data
GROUP BY ALL
