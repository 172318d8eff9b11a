"""Skew-tolerant join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast threshold: this many keys or file names take a few tens of megabytes at most.
BROADCAST_ROWS = 200_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with at most one row per key.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. If the
    lookup table was just aggregated by the join key, Spark reuses its partitioning and the hot
    key ends up in a single task. Adding a hash of the key to the join keys forces a separate
    shuffle of the lookup table. Spark still broadcasts it if it turns out to be small at runtime.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    key_hash = F.xxhash64(*join_keys)
    left = df.withColumn("key_hash", key_hash)
    right = lookup_df.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *join_keys], how).drop("key_hash")


def broadcast_if_small(keys: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    Spark greatly overestimates the size of a small key set derived from a large table, and
    runtime statistics arrive only after the other side has been shuffled. This triggers a count,
    so ``keys`` should be cheap to recompute.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose key may be in ``keys``, without shuffling ``df``.

    The keys are broadcast as a bounded-size bitmap (a single-hash Bloom filter), so the key
    column must have the same type on both sides. The false positive rate grows with the number
    of keys, so follow this with an exact join.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * BROADCAST_ROWS))
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("marked_word")).agg(
        F.bit_or(mask).alias("marked_bits")
    )
    is_set = (word_index == F.col("marked_word")) & (
        mask.bitwiseAND(F.col("marked_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's aggregates, using null-safe equality to match ``groupBy``."""
    aliases = {key: f"group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(aggregates.withColumnsRenamed(aliases), join_condition).drop(
        *aliases.values()
    )
