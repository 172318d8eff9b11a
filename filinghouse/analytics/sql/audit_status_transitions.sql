WITH states AS (
    SELECT reg_code, fiscal_year, CASE WHEN audited THEN 'audited' ELSE 'unaudited' END AS state
    FROM ($filings)
    WHERE fiscal_year BETWEEN 2015 AND 2023
), moves AS (
    SELECT
        fiscal_year,
        coalesce(p.state, 'absent') AS previous_state,
        coalesce(c.state, 'absent') AS current_state,
        count(*) AS entities
    FROM states c
    FULL JOIN (SELECT * REPLACE (fiscal_year + 1 AS fiscal_year) FROM states) p USING (reg_code, fiscal_year)
    WHERE fiscal_year BETWEEN 2016 AND 2023
    GROUP BY ALL
)
SELECT *, entities / sum(entities) OVER (PARTITION BY fiscal_year, previous_state) AS share FROM moves
