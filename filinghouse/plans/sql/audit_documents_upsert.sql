WITH general AS ($general_after_delivery),
earlier AS ($publish_audit_counts),
later AS (WITH report_general_data AS (FROM general) SELECT * FROM ($publish_audit_counts))
SELECT _id, earlier.value AS previous_value, later.value, CASE
    WHEN earlier.value IS NULL THEN 'inserted'
    WHEN later.value IS NULL THEN 'deleted'
    WHEN earlier.value <> later.value THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM earlier FULL JOIN later USING (_id)
