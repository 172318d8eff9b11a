"""Data profiling for the staging tables: column statistics and hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from filinghouse.functions.values import or_zero
from filinghouse.operators.frequent import frequent_keys
from filinghouse.operators.sets import union_all
from filinghouse.schemas import DATE, LONG, TEXT


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and range of text, integer and date columns.

    A single scan unpivots each row into cells. Pre-aggregating by column and value distributes the
    work across all values of all columns, and reduces a dominant value to one row per task.
    """
    cells = df.select(
        F.inline(F.array(*(_normalize_cell(field) for field in df.schema)))
    )
    value_counts = cells.groupBy("column_name", "text", "number").agg(
        F.count("*").alias("rows")
    )
    # Add one row per column so that the columns of an empty table are still reported.
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )

    is_null = F.col("text").isNull() & F.col("number").isNull()
    is_date = F.col("column_name").isin(
        [f.name for f in df.schema if f.dataType == DATE]
    )

    def format_value(number: Column) -> Column:
        date_value = F.date_from_unix_date(number.cast("int"))
        return F.when(is_date, date_value.cast(TEXT)).otherwise(number.cast(TEXT))

    return (
        union_all([value_counts, column_names])
        .groupBy("column_name")
        .agg(
            or_zero(F.sum("rows")).alias("row_count"),
            or_zero(F.sum(F.when(is_null, F.col("rows")))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            format_value(F.min("number")).alias("min_value"),
            format_value(F.max("number")).alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of the rows, such as umbrella codes."""
    return frequent_keys(df, key, min_share).select(
        F.col(key).alias("business_key"),
        F.col("total_rows").alias("feed_rows"),
        F.col("key_rows").alias("estimated_rows"),
    )


def _normalize_cell(field: StructField) -> Column:
    """Encode a value as text or an order-preserving number, so all columns share one type."""
    value = F.col(field.name)
    text = F.lit(None)
    number = F.lit(None)
    if field.dataType == TEXT:
        text = value
    else:
        number = F.unix_date(value) if field.dataType == DATE else value
    return F.struct(
        F.lit(field.name).alias("column_name"),
        text.cast(TEXT).alias("text"),
        number.cast(LONG).alias("number"),
    )
