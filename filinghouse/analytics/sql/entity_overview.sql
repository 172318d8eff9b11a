WITH years AS ($filings), filed AS (
    SELECT
        reg_code,
        count(DISTINCT fiscal_year) AS filed_years,
        min(fiscal_year) AS first_fiscal_year,
        max(fiscal_year) AS last_fiscal_year,
        count(DISTINCT fiscal_year) FILTER (audited = 'Jah') AS audited_years
    FROM report_general_data
    GROUP BY reg_code
), runs AS (
    SELECT reg_code, count(*) AS run_length
    FROM (
        SELECT reg_code, fiscal_year - row_number() OVER (PARTITION BY reg_code ORDER BY fiscal_year) AS run
        FROM years
        WHERE audited
    )
    GROUP BY reg_code, run
), taxed AS (
    SELECT
        reg_code,
        count(DISTINCT (year, quarter)) AS tax_quarters,
        sum(state_taxes)::BIGINT AS state_taxes,
        sum(employee_taxes)::BIGINT AS labour_taxes
    FROM tax_data
    GROUP BY reg_code
)
SELECT
    reg_code,
    CASE WHEN taxed.reg_code IS NULL THEN 'reports_only' WHEN filed.reg_code IS NULL THEN 'tax_only' ELSE 'both' END
        AS coverage,
    coalesce(filed_years, 0) AS filed_years,
    first_fiscal_year,
    last_fiscal_year,
    coalesce(audited_years, 0) AS audited_years,
    coalesce((SELECT max(run_length) FROM runs WHERE runs.reg_code = filed.reg_code), 0) AS longest_audit_run,
    coalesce(tax_quarters, 0) AS tax_quarters,
    state_taxes,
    labour_taxes
FROM filed FULL JOIN taxed USING (reg_code)
WHERE reg_code IS NOT NULL
