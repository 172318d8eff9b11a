SELECT
    delivery_no,
    object_key,
    sum(octet_length(line_bytes))::BIGINT AS byte_count,
    sha256(unhex(string_agg(hex(line_bytes), '' ORDER BY line_no))) AS sha256
FROM landing_lines
WHERE regexp_full_match(object_key, '(report_general_data|report_financial_data|tax_data)/.*\.csv')
GROUP BY ALL
