WITH activities AS (
    SELECT
        emtak,
        count(*) FILTER (fiscal_year = 2016) AS first_filings,
        count(*) FILTER (fiscal_year = 2023) AS last_filings,
        avg(audited::INT) FILTER (fiscal_year = 2016) AS first_share,
        avg(audited::INT) FILTER (fiscal_year = 2023) AS last_share
    FROM ($filings) LEFT JOIN ($latest_tax_rows) USING (reg_code)
    WHERE fiscal_year IN (2016, 2023)
    GROUP BY emtak
), weighted AS (
    SELECT
        *,
        first_filings / nullif(sum(first_filings) OVER (), 0) AS w0,
        last_filings / nullif(sum(last_filings) OVER (), 0) AS w1,
        coalesce(first_share, last_share) AS s0,
        coalesce(last_share, first_share) AS s1
    FROM activities
)
SELECT
    * EXCLUDE (w0, w1, s0, s1),
    (s1 - s0) * (w0 + w1) / 2 AS rate_effect,
    (w1 - w0) * (s0 + s1) / 2 AS mix_effect
FROM weighted
