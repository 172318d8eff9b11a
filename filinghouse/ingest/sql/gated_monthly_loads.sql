WITH RECURSIVE editions AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY delivery_no) AS turn
    FROM ($edition_totals)
), states AS (
    SELECT
        0::BIGINT AS turn, 0 AS delivery_no, source_file, 0::BIGINT AS rows_before,
        0::BIGINT AS data_lines, 0::BIGINT AS good_lines, '' AS verdict,
        count(lacks_value) AS rows_after, sum(amount)::BIGINT AS amount_after
    FROM (FROM editions WHERE turn = 1) LEFT JOIN ($staged_rows) USING (feed, source_file)
    GROUP BY source_file
    UNION ALL
    SELECT
        e.turn, e.delivery_no, e.source_file, s.rows_after, e.data_lines, e.row_count,
        CASE
            WHEN 10 * (e.data_lines - e.row_count) > e.data_lines THEN 'damaged'
            WHEN 5 * e.row_count < 4 * s.rows_after THEN 'shrunk'
            ELSE 'loaded'
        END AS outcome,
        if(outcome = 'loaded', e.row_count, s.rows_after),
        if(outcome = 'loaded', e.amount_total, s.amount_after)
    FROM states s JOIN editions e ON e.source_file = s.source_file AND e.turn = s.turn + 1
)
SELECT * EXCLUDE (turn) FROM states WHERE turn > 0
