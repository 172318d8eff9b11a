WITH general AS ($general_after_delivery),
financial AS ($financial_after_delivery),
earlier AS (SELECT *, count(*) AS copies FROM ($financial_fact_rows) GROUP BY ALL),
later AS (
    WITH report_general_data AS (FROM general), report_financial_data AS (FROM financial)
    SELECT *, count(*) AS copies FROM ($financial_fact_rows) GROUP BY ALL
)
SELECT
    fy_report_id,
    CASE WHEN earlier.copies IS NULL THEN 'inserted' WHEN later.copies IS NULL THEN 'deleted' ELSE 'updated' END
        AS action,
    coalesce(earlier.copies, 0) AS rows_before,
    coalesce(later.copies, 0) AS rows_after,
    earlier.revenue AS revenue_before,
    later.revenue AS revenue_after,
    earlier.assets AS assets_before,
    later.assets AS assets_after
FROM earlier FULL JOIN later USING (fy_report_id)
WHERE earlier IS DISTINCT FROM later
