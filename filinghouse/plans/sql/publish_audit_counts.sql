SELECT concat(fiscal_year, '_audited_', audited) AS _id, count(*)::VARCHAR AS value
FROM report_general_data
GROUP BY ALL
