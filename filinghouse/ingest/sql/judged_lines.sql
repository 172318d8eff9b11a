-- Each data line with all its fields read as every type, and the reason if it is malformed.
WITH layouts (feed, width, typed) AS (
    VALUES
        ('report_general_data', 18, [
            (6, 'fiscal_year', 'int'), (8, 'period_start', 'date'), (9, 'period_end', 'date'),
            (10, 'submission_date', 'date')
        ]),
        ('report_financial_data', 5, [(5, 'element_value', 'money')]),
        ('tax_data', 10, [
            (6, 'county', 'int'), (7, 'state_taxes', 'money'), (8, 'employee_taxes', 'money'),
            (9, 'revenue', 'money'), (10, 'employees', 'int')
        ])
), converted AS (
    SELECT
        *,
        [try_cast(regexp_extract(t, '^ *([+-]?\d+) *\z', 1) AS INT) FOR t IN texts] AS ints,
        [try_cast(regexp_extract(t, '^ *([+-]?\d+)(\.\d+)? *\z', 1) AS BIGINT) FOR t IN texts] AS euros,
        [
            CASE WHEN regexp_full_match(t, ' *(\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}) *') AND t NOT LIKE '%0000%'
                THEN try_cast(regexp_replace(t, '(\d\d)\.(\d\d)\.(\d{4})', '\3-\2-\1') AS DATE) END
            FOR t IN texts
        ] AS dates
    FROM ($split_lines) JOIN layouts USING (feed)
), checked AS (
    SELECT *, CASE WHEN len(texts) = width THEN [
        f[2] FOR f IN typed IF texts[f[1]] IS NOT NULL AND CASE f[3]
            WHEN 'int' THEN ints[f[1]] IS NULL
            WHEN 'money' THEN euros[f[1]] IS NULL
            ELSE dates[f[1]] IS NULL
        END
    ][1] END AS bad_column
    FROM converted
)
SELECT *, CASE
    WHEN len(texts) IS DISTINCT FROM width THEN 'shape'
    WHEN bad_column IS NOT NULL THEN 'value'
END AS reason
FROM checked
