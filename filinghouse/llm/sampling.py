"""Deterministic, size-bounded samples and holdout folds for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.functions.values import all_not_null
from filinghouse.steps import InputError

MAX_GROUPS = 2_000

_HASH_RANGE = 1 << 52
# Each row counts as at least this many bytes, which also caps the sample's row count.
_MIN_TEXT_BYTES = 64
# Minimum expected sample size, so that a group with a few very long texts is not missed.
_MIN_SAMPLED_TEXTS = 32


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_texts(
    df: DataFrame,
    max_bytes: int,
    column: str = "text",
    by: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample distinct, untruncated texts in hash order until their size reaches ``max_bytes``.

    If ``by`` names a string column, the sample is stratified by it and the limit applies per
    group. Only the last sampled text can exceed the limit. Nulls are excluded, and the result is
    independent of row order and partitioning. Returns the text column and the ``keep`` columns.
    """
    group = F.col(by) if by else F.lit("")
    keep_aliases = [f"kept_{i}" for i in range(len(keep))]
    texts = df.select(column, group, *keep).toDF("text", "group", *keep_aliases)
    texts = texts.filter(all_not_null("text", "group"))
    size = F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES))
    rate = F.greatest(2 * max_bytes / F.sum(size), _MIN_SAMPLED_TEXTS / F.count("*"))
    rates = (
        texts.groupBy("group")
        .agg(rate)
        .orderBy("group")
        .limit(MAX_GROUPS + 1)
        .collect()
    )
    if len(rates) > MAX_GROUPS:
        raise InputError(f"{by} has more than {MAX_GROUPS} values")

    # Downsample to about twice the byte limit first to keep the window's sort small.
    rate_by_group = F.create_map(*(F.lit(value) for row in rates for value in row))
    sample_key = F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = texts.filter(
        sample_key < rate_by_group.cast("map<string, double>")[F.col("group")]
    ).distinct()
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy("group").orderBy(sample_key, "text")) - size
    )
    sample = candidates.withColumn("before", preceding_bytes).filter(
        F.col("before") < max_bytes
    )
    return sample.select("text", *keep_aliases).toDF(column, *keep)
