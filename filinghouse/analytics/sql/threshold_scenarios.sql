WITH judged AS (
    SELECT *, coalesce(revenue > revenue_limit OR assets > assets_limit, false) AS is_over
    FROM (
        SELECT *, unnest((SELECT list(t) FROM audit_thresholds t), recursive := true)
        FROM ($described_filings)
        WHERE coalesce(revenue, assets) IS NOT NULL
    )
)
SELECT
    scenario,
    fiscal_year,
    count(*) AS filings,
    count(*) FILTER (is_over) AS over_filings,
    count(*) FILTER (audited AND NOT is_over) AS released,
    count(*) FILTER (is_over AND NOT audited) AS newly_bound,
    coalesce(sum(revenue) FILTER (is_over AND revenue > 0), 0) / sum(revenue) FILTER (revenue > 0)
        AS revenue_covered
FROM judged
GROUP BY ALL
