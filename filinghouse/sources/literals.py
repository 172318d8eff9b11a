"""Embed a few rows of settings or results in a query plan as literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_rows(rows: Iterable[Sequence[object]], schema: StructType) -> Column:
    """Return the rows as a literal array of structs."""
    return F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        ArrayType(schema)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType
) -> DataFrame:
    """Build a DataFrame of literals that has size statistics and needs no Python worker to read."""
    return spark.range(1, numPartitions=1).select(F.inline(literal_rows(rows, schema)))
