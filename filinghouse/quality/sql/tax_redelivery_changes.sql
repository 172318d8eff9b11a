WITH earlier AS (
    SELECT * FROM tax_data
    WHERE source_file IN (SELECT source_file FROM ($ready_files) WHERE feed = 'tax_data')
), later AS (
    SELECT * FROM ($load_tax) WHERE source_file IN (SELECT source_file FROM earlier)
), differing AS (
    SELECT DISTINCT source_file, reg_code
    FROM ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier))
), totals AS (
    SELECT
        d.source_file,
        d.reg_code,
        count(*) FILTER (NOT is_new) AS rows_before,
        count(*) FILTER (is_new) AS rows_after,
        sum(revenue) FILTER (NOT is_new)::BIGINT AS revenue_before,
        sum(revenue) FILTER (is_new)::BIGINT AS revenue_after
    FROM differing d
    JOIN (SELECT *, false AS is_new FROM earlier UNION ALL SELECT *, true FROM later) e
        ON e.source_file = d.source_file AND e.reg_code IS NOT DISTINCT FROM d.reg_code
    GROUP BY ALL
)
SELECT
    source_file,
    reg_code,
    CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change,
    rows_before, rows_after, revenue_before, revenue_after
FROM totals
