WITH quarters AS (
    SELECT DISTINCT ON (reg_code, year, quarter)
        reg_code, make_date(year, 3 * quarter - 2, 1) AS first_day,
        entity_name AS name, entity_type AS type, emtak_field AS emtak
    FROM tax_data
    WHERE reg_code IS NOT NULL
    ORDER BY entity_name DESC NULLS LAST, entity_type DESC NULLS LAST, emtak_field DESC NULLS LAST
), marked AS (
    SELECT *, (name, type, emtak) IS DISTINCT FROM
        lag((name, type, emtak)) OVER (PARTITION BY reg_code ORDER BY first_day) AS differs
    FROM quarters
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY reg_code ORDER BY first_day)::INT AS version_no FROM marked
)
SELECT
    reg_code, version_no, name, type, emtak,
    min(first_day) AS valid_from,
    lead(min(first_day)) OVER (PARTITION BY reg_code ORDER BY version_no) AS valid_to,
    count(*) AS quarters_seen
FROM numbered
GROUP BY reg_code, version_no, name, type, emtak
