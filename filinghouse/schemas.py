"""Schema definitions for the staging tables, analyst settings and the star schema."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()

# Whole euros. The largest balance sheet amounts do not fit in 32 bits.
MONEY = LONG


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_LINES = schema_of(object_key=TEXT, line_no=LONG, line_text=TEXT)
LANDING_LINES = schema_of(
    object_key=TEXT, delivery_no=INT, line_no=LONG, line_bytes=BINARY
)

REPORT_GENERAL_DATA = schema_of(
    report_id=TEXT,
    filled_report_id=TEXT,
    reg_code=TEXT,
    legal_form=TEXT,
    status=TEXT,
    fiscal_year=INT,
    consolidated=TEXT,
    period_start=DATE,
    period_end=DATE,
    submission_date=DATE,
    audited=TEXT,
    report_category=TEXT,
    min_category=TEXT,
    audit_type=TEXT,
    audit_decision=TEXT,
    modification_main=TEXT,
    modification_other=TEXT,
    modification_cont=TEXT,
    source_file=TEXT,
)

REPORT_FINANCIAL_DATA = schema_of(
    report_id=TEXT,
    table_type=TEXT,
    element_est=TEXT,
    element_eng=TEXT,
    element_value=MONEY,
    year=INT,
    source_file=TEXT,
)

TAX_DATA = schema_of(
    reg_code=TEXT,
    entity_name=TEXT,
    entity_type=TEXT,
    sales_tax_reg=TEXT,
    emtak_field=TEXT,
    county=INT,
    state_taxes=MONEY,
    employee_taxes=MONEY,
    revenue=MONEY,
    employees=INT,
    year=INT,
    quarter=INT,
    source_file=TEXT,
)

AUDIT_THRESHOLDS = schema_of(scenario=TEXT, revenue_limit=MONEY, assets_limit=MONEY)
PRICE_INDEX = schema_of(price_year=INT, index_points=INT)
TERM_GLOSSARY = schema_of(source_term=TEXT, english_term=TEXT)

# Maps each measure in the financial fact table to its source element label.
# The "Deprecation" spelling is intentional: the published fact table has always used it.
MEASURE_LABELS = {
    "current_assets": "CurrentAssets",
    "current_liabilities": "CurrentLiabilities",
    "non_current_assets": "NonCurrentAssets",
    "non_current_liabilities": "NonCurrentLiabilities",
    "revenue": "Revenue",
    "profit_loss": "TotalAnnualPeriodProfitLoss",
    "total_profit_loss": "TotalProfitLoss",
    "labour_expense": "LaborExpense",
    "deprecation_impairment": "DeprecationAndImpairmentLossReversal",
    "cash": "CashAndCashEquivalents",
    "equity": "Equity",
    "issued_capital": "IssuedCapital",
    "assets": "Assets",
}

DATE_DIM = schema_of(
    date_id=LONG,
    full_date=DATE,
    fiscal_year=INT,
    year=INT,
    quarter=INT,
    month=INT,
    week=INT,
    day=INT,
    is_weekend=BOOLEAN,
)

ENTITY_DIM = schema_of(
    entity_id=LONG,
    reg_code=TEXT,
    legal_form=TEXT,
    status=TEXT,
    name=TEXT,
    type=TEXT,
    emtak=TEXT,
)

FY_REPORT_DIM = schema_of(
    fy_report_id=TEXT,
    entity_id=LONG,
    fiscal_year_id=LONG,
    fiscal_year=INT,
    period_start=DATE,
    period_end=DATE,
    submission_date=DATE,
    audited=BOOLEAN,
    audit_type=TEXT,
    audit_decision=TEXT,
)

FINANCIAL_PERFORMANCE_FACT = schema_of(
    financial_performance_id=LONG,
    fy_report_id=TEXT,
    **dict.fromkeys(MEASURE_LABELS, MONEY)
)

TAX_FACT = schema_of(
    tax_data_id=LONG,
    entity_id=LONG,
    date_id=LONG,
    year=INT,
    quarter=INT,
    state_taxes=MONEY,
    labour_taxes=MONEY,
    revenue=MONEY,
    nr_employees=INT,
)

STAR_TABLES = {
    "date_dim": DATE_DIM,
    "entity_dim": ENTITY_DIM,
    "fy_report_dim": FY_REPORT_DIM,
    "financial_performance_fact": FINANCIAL_PERFORMANCE_FACT,
    "tax_fact": TAX_FACT,
}
