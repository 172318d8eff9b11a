SELECT *, name IS NOT NULL AND legal_form IS NOT NULL AS described
FROM ($entity_attributes)
WHERE emtak IS NOT NULL
