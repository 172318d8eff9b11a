WITH judged AS (
    SELECT
        fiscal_year,
        emtak,
        coalesce(revenue > 2000000 OR assets > 1500000, false) AS by_fixed,
        coalesce(revenue > 2000::BIGINT * index_points OR assets > 1500::BIGINT * index_points, false)
            AS by_indexed
    FROM ($described_filings) JOIN price_index ON price_year = fiscal_year
    WHERE coalesce(revenue, assets) IS NOT NULL
)
SELECT
    fiscal_year,
    emtak,
    count(*) AS filings,
    count(*) FILTER (by_fixed) AS over_fixed,
    count(*) FILTER (by_indexed) AS over_indexed,
    count(*) FILTER (by_fixed AND NOT by_indexed) AS crept_in,
    crept_in / nullif(over_fixed, 0) AS crept_share
FROM judged
GROUP BY fiscal_year, emtak
