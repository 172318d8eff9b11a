"""Long-to-wide pivot."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_per_label(
    label_col: str, value_col: str, column_labels: Mapping[str, str]
) -> list[Column]:
    """Build a conditional max for each output column, over rows that match its label exactly."""
    labels = F.col(label_col)
    values = F.col(value_col)
    return [
        F.max(F.when(labels == label, values)).alias(name)
        for name, label in column_labels.items()
    ]


def pivot_max(
    df: DataFrame,
    key: str,
    label_col: str,
    value_col: str,
    column_labels: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key with the maximum value for each label, or null if it is absent.

    Conditional aggregation needs one shuffle, whereas ``DataFrame.pivot`` needs two.
    """
    return df.groupBy(key).agg(*max_per_label(label_col, value_col, column_labels))
