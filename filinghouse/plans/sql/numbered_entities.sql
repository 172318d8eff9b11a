SELECT
    row_number() OVER (
        ORDER BY reg_code NULLS FIRST, legal_form NULLS FIRST, status NULLS FIRST, name NULLS FIRST,
            type NULLS FIRST, emtak NULLS FIRST
    ) AS entity_id,
    *
FROM ($entity_attributes)
