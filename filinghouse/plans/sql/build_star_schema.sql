WITH reports AS ($report_dim_rows), facts AS ($financial_fact_rows)
SELECT
    'date_dim' AS table_name, count(*) AS row_count, count(*) AS distinct_ids,
    NULL::BIGINT AS entities, NULL::BIGINT AS undated_rows, 0::BIGINT AS dangling_rows
FROM ($calendar_days)
UNION ALL
SELECT 'entity_dim', count(*), count(*), count(reg_code), NULL, 0 FROM ($entity_attributes)
UNION ALL
SELECT 'fy_report_dim', count(*), count(DISTINCT fy_report_id), count(DISTINCT reg_code),
    count(*) - count(fiscal_year_id), 0
FROM reports
UNION ALL
SELECT 'financial_performance_fact', count(*), count(*),
    (SELECT count(DISTINCT reg_code) FROM reports SEMI JOIN facts USING (fy_report_id)), NULL, 0
FROM facts
UNION ALL
SELECT 'tax_fact', count(*), count(*), count(DISTINCT reg_code), count(*) - count(date_id), 0
FROM ($tax_fact_rows)
