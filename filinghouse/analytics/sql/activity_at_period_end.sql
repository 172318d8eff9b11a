WITH periods AS (
    SELECT reg_code, period_end, bool_or(audited IS NOT DISTINCT FROM 'Jah') AS audited
    FROM report_general_data
    WHERE reg_code IS NOT NULL AND period_end IS NOT NULL
    GROUP BY ALL
), at_the_time AS (
    SELECT DISTINCT ON (p.reg_code, period_end)
        p.*, year AS tax_year, quarter AS tax_quarter, emtak_field AS emtak_then
    FROM periods p
    LEFT JOIN tax_data t ON t.reg_code = p.reg_code AND make_date(year, 3 * quarter - 2, 1) <= period_end
    ORDER BY year DESC, quarter DESC, entity_name DESC NULLS LAST, entity_type DESC NULLS LAST,
        emtak_field DESC NULLS LAST
)
SELECT
    at_the_time.*,
    emtak AS emtak_now,
    CASE WHEN tax_year IS NOT NULL THEN emtak_then IS DISTINCT FROM emtak END AS changed
FROM at_the_time LEFT JOIN ($latest_tax_rows) USING (reg_code)
