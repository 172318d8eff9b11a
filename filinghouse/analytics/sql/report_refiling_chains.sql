WITH RECURSIVE parents AS (
    SELECT report_id, max(filled_report_id) FILTER (
        filled_report_id <> report_id AND filled_report_id IN (SELECT report_id FROM report_general_data)
    ) AS parent_id
    FROM report_general_data
    WHERE report_id IS NOT NULL
    GROUP BY report_id
), descent AS (
    SELECT report_id, report_id AS original_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.report_id, original_id, depth + 1 FROM parents p JOIN descent d ON p.parent_id = d.report_id
)
SELECT *
FROM parents
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY original_id) AS family_size FROM descent) USING (report_id)
