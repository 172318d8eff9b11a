WITH cells AS (
    SELECT 'report_general_data' AS table_name, name, cell[1] AS kind, cell[2] AS text
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM report_general_data)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'report_financial_data', name, cell[1], cell[2]
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM report_financial_data)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tax_data', name, cell[1], cell[2]
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM tax_data)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
), ordered AS (
    SELECT *, CASE kind
        WHEN 'VARCHAR' THEN NULL
        WHEN 'DATE' THEN text::DATE - DATE '1970-01-01'
        ELSE text::BIGINT
    END AS sort_key
    FROM cells
)
SELECT
    table_name,
    name AS column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count,
    arg_min(text, sort_key) AS min_value,
    arg_max(text, sort_key) AS max_value,
    max(length(text)) FILTER (kind = 'VARCHAR')::INT AS max_length
FROM ordered
GROUP BY ALL
