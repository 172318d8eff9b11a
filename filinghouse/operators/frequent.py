"""Frequent key (heavy hitter) detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.functions.values import all_not_null


def frequent_keys(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return keys that account for at least ``min_support`` of the rows with a non-null key.

    The output columns are the key, ``key_rows`` and ``total_rows``.

    The first scan finds candidates using a fixed number of counters, with no false negatives.
    The second counts only those candidates. Regardless of key cardinality, each task shuffles at
    most about ``2 / min_support`` rows; the same bound applies to the broadcast and the window.
    """
    keys = df.filter(all_not_null(key)).select(key)
    candidates = keys.freqItems([key], min_support / 2).toDF("keys")
    candidates = candidates.select(F.explode("keys").alias("candidate"))
    counts = (
        keys.join(F.broadcast(candidates), F.col(key) == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias(key))
        .agg(F.count("*").alias("key_rows"))
        .withColumn("total_rows", F.sum("key_rows").over(Window.partitionBy()))
    )
    return counts.filter(
        all_not_null(key) & (F.col("key_rows") / F.col("total_rows") >= min_support)
    )
