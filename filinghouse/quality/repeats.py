"""Checks for duplicate keys and conflicting values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.functions.values import all_not_null
from filinghouse.operators.joins import broadcast_if_small, lookup_join
from filinghouse.scratch import cut_lineage

ROWS_PER_TASK = 500_000


def find_duplicate_keys(staged_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their counts of rows, distinct variants and source files.

    Duplicates are rare, so they are detected on the key columns before full rows are compared.
    """
    keyed_df = staged_df.filter(all_not_null(*key))
    duplicate_keys = (
        keyed_df.groupBy(*key).count().filter(F.col("count") > 1).drop("count")
    )
    payload = F.struct(
        *(name for name in staged_df.columns if name not in (*key, "source_file"))
    )
    return (
        lookup_join(keyed_df, duplicate_keys, key, "inner")
        .groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(payload).alias("variants"),
            F.count_distinct("source_file").alias("file_count"),
        )
    )


def conflicting_figures(financial: DataFrame) -> DataFrame:
    """Find labels with conflicting values within a report. The fact table keeps the largest.

    ``outdated`` flags labels whose largest value is not in the latest year's file. Reports are
    compared in partitions of about ``ROWS_PER_TASK`` rows, regardless of table size. To avoid
    skew, large reports are split across several partitions by value.
    """
    key = ["report_id", "element_eng"]
    value = F.col("element_value")
    figure_cols = [*key, "element_value", "table_type"]
    figures = financial.filter(all_not_null(*key, "element_value")).select(
        *figure_cols, "year"
    )
    report_sizes = financial.groupBy("report_id").count()
    hot_keys = broadcast_if_small(
        cut_lineage(report_sizes.filter(F.col("count") > ROWS_PER_TASK // 10))
    )
    parallelism = financial.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(financial.count() // ROWS_PER_TASK + 1, parallelism)

    # Exact distinct counts are expensive, so a window first selects the few keys that need them.
    key_window = Window.partitionBy(*key)
    conflicts = (
        figures.join(hot_keys, "report_id", "left_anti")
        .repartition(num_partitions, "report_id")
        .withColumn(
            "differs", F.min(value).over(key_window) < F.max(value).over(key_window)
        )
        .filter("differs")
        .select(*figure_cols, "year", F.lit(1).alias("rows"))
    )
    hot_key_figures = (
        figures.join(hot_keys, "report_id", "left_semi")
        .hint("rebalance", *key, "element_value")
        .groupBy(*figure_cols)
        .agg(F.max("year").alias("year"), F.count("*").alias("rows"))
    )
    return (
        conflicts.unionByName(hot_key_figures)
        .groupBy(*key)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct(value).alias("distinct_values"),
            F.min(value).alias("smallest"),
            F.max(value).alias("largest"),
            F.count_distinct("table_type").alias("statements"),
            F.max(F.struct("year", value))["element_value"].alias("newest_value"),
        )
        .filter(F.col("distinct_values") > 1)
        .withColumn("outdated", F.col("newest_value") != F.col("largest"))
    )
