WITH known (label) AS (
    SELECT unnest([
        'CurrentAssets', 'CurrentLiabilities', 'NonCurrentAssets', 'NonCurrentLiabilities', 'Revenue',
        'TotalAnnualPeriodProfitLoss', 'TotalProfitLoss', 'LaborExpense',
        'DeprecationAndImpairmentLossReversal', 'CashAndCashEquivalents', 'Equity', 'IssuedCapital', 'Assets'
    ])
), used AS (
    SELECT
        year, element_eng, count(*) AS row_count, count(DISTINCT report_id) AS reports,
        coalesce(element_eng IN (SELECT label FROM known), false) AS mapped
    FROM report_financial_data
    GROUP BY year, element_eng
)
SELECT *, (
    SELECT label FROM known
    WHERE NOT mapped AND levenshtein(lower(label), lower(element_eng)) <= 2
    ORDER BY levenshtein(lower(label), lower(element_eng)), label
    LIMIT 1
) AS near_label
FROM used
