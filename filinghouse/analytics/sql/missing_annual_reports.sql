WITH filed AS ($filings), unfiled AS (
    SELECT reg_code, year, count(DISTINCT quarter) AS quarters_seen, sum(revenue)::BIGINT AS revenue
    FROM tax_data t
    WHERE reg_code IS NOT NULL AND year <= 2023
        AND NOT EXISTS (FROM filed f WHERE f.reg_code = t.reg_code AND f.fiscal_year = t.year)
    GROUP BY ALL
)
SELECT u.*, max(fiscal_year) AS last_filed_year, arg_max(audited, fiscal_year) AS last_was_audited
FROM unfiled u LEFT JOIN filed f ON f.reg_code = u.reg_code AND f.fiscal_year < u.year
GROUP BY ALL
