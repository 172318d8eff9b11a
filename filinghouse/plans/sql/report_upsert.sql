WITH sides AS (
    SELECT DISTINCT ON (delivered, report_id)
        delivered, report_id, struct_pack(reg_code, fiscal_year, submission_date, status, audited) AS content
    FROM (
        SELECT *, false AS delivered FROM report_general_data
        UNION ALL BY NAME
        SELECT *, true AS delivered FROM ($load_report_general)
    )
    WHERE report_id IS NOT NULL
    ORDER BY submission_date DESC NULLS LAST, reg_code DESC NULLS LAST, fiscal_year DESC NULLS LAST,
        status DESC NULLS LAST, audited DESC NULLS LAST
)
SELECT report_id, unnest(coalesce(s.content, t.content)), CASE
    WHEN t.delivered IS NULL THEN 'inserted'
    WHEN s.delivered AND s.content IS DISTINCT FROM t.content THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM (FROM sides WHERE NOT delivered) t FULL JOIN (FROM sides WHERE delivered) s USING (report_id)
