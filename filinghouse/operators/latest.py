"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last.

    Only the ``keys`` and ``order_by`` columns are returned, so ties cannot make the result depend
    on partitioning. Null keys form their own group. Map-side aggregation leaves one row per key
    in each task before the shuffle, so hot keys do not cause skew.
    """
    latest = F.max(F.struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")
