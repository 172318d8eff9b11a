WITH editions AS (
    SELECT *, delivery_no < (SELECT max(delivery_no) FROM landing_lines) AS remains
    FROM ($edition_totals)
    WHERE delivery_no > 1
)
SELECT
    source_file,
    feed,
    arg_max(row_count, delivery_no) AS rows_before,
    coalesce(arg_max(row_count, delivery_no) FILTER (remains), 0) AS rows_after,
    max(delivery_no) FILTER (remains) AS restored_delivery,
    arg_max_null(amount_total, delivery_no) FILTER (remains) AS amount_after
FROM editions
GROUP BY ALL
