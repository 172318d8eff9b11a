SELECT reg_code, year, quarter, sum(revenue)::BIGINT AS revenue
FROM tax_data
WHERE reg_code IS NOT NULL
GROUP BY ALL
