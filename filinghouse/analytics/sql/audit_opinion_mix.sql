WITH final_reports AS (
    SELECT * FROM report_general_data
    WHERE reg_code IS NOT NULL AND fiscal_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reg_code, fiscal_year
        ORDER BY submission_date DESC NULLS LAST, report_id DESC NULLS LAST, audited DESC NULLS LAST,
            audit_type DESC NULLS LAST, audit_decision DESC NULLS LAST
    ) = 1
)
SELECT
    fiscal_year, audit_type, audit_decision, count(*) AS reports,
    count(*) / sum(count(*)) OVER (PARTITION BY fiscal_year) AS share_of_year
FROM final_reports
WHERE audited = 'Jah'
GROUP BY fiscal_year, audit_type, audit_decision
