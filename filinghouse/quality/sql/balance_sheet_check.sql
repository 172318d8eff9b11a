SELECT
    report_id,
    assets,
    assets - coalesce(current_assets, 0) - coalesce(non_current_assets, 0) AS asset_gap,
    assets - coalesce(current_liabilities, 0) - coalesce(non_current_liabilities, 0) - coalesce(equity, 0)
        AS funding_gap
FROM ($report_figures)
WHERE report_id IS NOT NULL AND (abs(asset_gap) > 2 OR abs(funding_gap) > 2)
