WITH files AS (
    SELECT
        object_key,
        nullif(regexp_extract(
            object_key, '^(report_general_data|report_financial_data|tax_data)/.*\.csv\z', 1
        ), '') AS feed,
        string_split(object_key, '/')[-1] AS name,
        count(*) AS line_count,
        sum(strlen(line_text) + 1)::BIGINT AS byte_count
    FROM feed_lines
    GROUP BY object_key
), named AS (
    SELECT *, CASE feed
        WHEN 'report_general_data' THEN true
        WHEN 'report_financial_data' THEN regexp_full_match(name, '(4\.)?[1-9]\d\d\d_.*\.csv')
        WHEN 'tax_data' THEN regexp_full_match(
            name, '(tasutud_maksud_)?[1-9]\d\d\d_([iI]{1,3}|[iI][vV])_kvartal\.csv'
        )
    END AS ready
    FROM files
)
SELECT
    object_key,
    feed,
    CASE WHEN feed IS NULL THEN 'ignored' WHEN ready THEN 'ready' ELSE 'misnamed' END AS status,
    CASE WHEN ready AND feed <> 'report_general_data'
        THEN try_cast(regexp_extract(name, '\d{4}') AS INT) END AS year,
    CASE WHEN ready AND feed = 'tax_data'
        THEN list_position(['i', 'ii', 'iii', 'iv'], lower(string_split(name, '_')[-2])) END AS quarter,
    line_count,
    byte_count
FROM named
