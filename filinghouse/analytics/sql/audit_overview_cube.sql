SELECT
    grouping(fiscal_year, legal_form, emtak)::INT AS grouping_level,
    fiscal_year,
    legal_form,
    emtak,
    count(*) AS filings,
    count(*) FILTER (audited) AS audited_filings,
    count(DISTINCT reg_code) AS entities,
    count(DISTINCT reg_code) FILTER (audited) AS audited_entities
FROM ($filings) JOIN ($entity_attributes) USING (reg_code)
GROUP BY CUBE (fiscal_year, legal_form, emtak)
HAVING count(*) > 0
