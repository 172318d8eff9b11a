"""Change detection between two snapshots of a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def compare_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Compare two snapshots that have the same columns and a unique, non-null key.

    Returns the key, each snapshot's non-key columns as the structs ``before`` and ``after``
    (null if the key is missing from that snapshot), and the change type as ``action``.
    Value comparison is null-safe.
    """
    values = F.struct(*(name for name in after.columns if name != key))
    old, new = F.col("before"), F.col("after")
    action = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(old == new, UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        before.select(key, values.alias("before"))
        .join(after.select(key, values.alias("after")), key, "full")
        .withColumn("action", action)
    )


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return only the inserted, updated and deleted rows from ``compare_snapshots``."""
    return compare_snapshots(before, after, key).filter(F.col("action") != UNCHANGED)
