-- Each report's largest value for the thirteen element labels of the financial fact.
SELECT *
FROM (SELECT report_id, element_eng, element_value FROM report_financial_data)
PIVOT (max(element_value) FOR element_eng IN (
    'CurrentAssets' AS current_assets,
    'CurrentLiabilities' AS current_liabilities,
    'NonCurrentAssets' AS non_current_assets,
    'NonCurrentLiabilities' AS non_current_liabilities,
    'Revenue' AS revenue,
    'TotalAnnualPeriodProfitLoss' AS profit_loss,
    'TotalProfitLoss' AS total_profit_loss,
    'LaborExpense' AS labour_expense,
    'DeprecationAndImpairmentLossReversal' AS deprecation_impairment,
    'CashAndCashEquivalents' AS cash,
    'Equity' AS equity,
    'IssuedCapital' AS issued_capital,
    'Assets' AS assets
))
