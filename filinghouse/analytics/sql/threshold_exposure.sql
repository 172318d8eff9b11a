SELECT
    fiscal_year,
    emtak,
    count(*) AS filings,
    count(*) FILTER (revenue > 2000000) AS over_revenue,
    count(*) FILTER (assets > 1500000) AS over_assets,
    count(*) FILTER (revenue > 2000000 OR assets > 1500000) AS over_either,
    count(*) FILTER (audited AND (revenue > 2000000 OR assets > 1500000)) AS over_and_audited,
    over_either / filings AS exposed_share
FROM ($described_filings)
WHERE coalesce(revenue, assets) IS NOT NULL
GROUP BY fiscal_year, emtak
