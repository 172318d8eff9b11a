WITH staged AS (
    SELECT feed, source_file, count(*) AS row_count, sum(amount)::BIGINT AS amount_total
    FROM ($staged_rows)
    GROUP BY ALL
)
SELECT
    feed,
    source_file,
    CASE WHEN d.row_count IS NULL THEN 'kept' WHEN s.row_count IS NULL THEN 'added' ELSE 'replaced' END
        AS action,
    coalesce(s.row_count, 0) AS rows_before,
    coalesce(d.row_count, s.row_count) AS rows_after,
    CASE WHEN d.row_count IS NULL THEN s.amount_total ELSE d.amount_total END AS amount_after
FROM staged s FULL JOIN ($delivered_file_totals) d USING (feed, source_file)
