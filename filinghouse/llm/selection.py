"""Filter documents by key with null-safe semi and anti joins, so null ids match each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.operators.joins import broadcast_if_small


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish texts with duplicate or null ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``."""
    return _join_key_list(docs, F.col("doc_id"), ids_df.select("doc_id"), "left_semi")


def exclude_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids_df``."""
    return _join_key_list(docs, F.col("doc_id"), ids_df.select("doc_id"), "left_anti")


def exclude_by_row_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys_df``."""
    return _join_key_list(docs, row_key(), keys_df.select("row_key"), "left_anti")


def _join_key_list(
    docs: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Join documents to ``keys_df``, shuffling them only if it is too large to broadcast."""
    lookup_df = broadcast_if_small(keys_df.toDF("listed_id"))
    return docs.join(lookup_df, join_key.eqNullSafe(lookup_df["listed_id"]), how)
