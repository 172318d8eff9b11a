"""Exact ranks within groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.operators.sets import union_all
from filinghouse.scratch import cut_lineage


def with_counts_below(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add exclusive cumulative counts and group totals to a histogram.

    ``histogram`` has one row per group and non-null value, so ties are already aggregated. For
    each column ``c`` in ``count_cols``, ``c_below`` is its sum over the group's smaller values and
    ``c_total`` its sum over the whole group. These support medians, k-th values and ROC curves.

    Values are range-partitioned into blocks of similar size and checkpointed to keep the
    boundaries stable. Each block gets an offset row with the sums of the preceding blocks, so a
    running sum within each block is sufficient and no task has to process an entire group.
    """
    partitioned = histogram.repartitionByRange(*keys, value_col)
    blocks = cut_lineage(partitioned.withColumn("block", F.spark_partition_id()))

    group_window = Window.partitionBy(*keys)
    block_totals = blocks.groupBy(*keys, "block").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    block_offsets = block_totals.select(
        *keys,
        "block",
        *(
            (F.sum(c).over(group_window.orderBy("block")) - F.col(c)).alias(c)
            for c in count_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in count_cols),
    )

    running_window = Window.partitionBy(*keys, "block").orderBy(
        F.asc_nulls_first(value_col)
    )
    counts_below = {
        f"{c}_below": F.sum(c).over(running_window) - F.col(c) for c in count_cols
    }
    totals = {
        f"{c}_total": F.max(f"{c}_total").over(running_window) for c in count_cols
    }
    ranked = union_all([blocks, block_offsets]).withColumns(counts_below | totals)
    return ranked.filter(F.col(value_col).isNotNull())


def value_at(rank: Column, value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the value at a 1-based rank, in ascending order.

    Apply it to the output of ``with_counts_below``. The result is null if the rank is out of range.
    """
    count_below = F.col(f"{count_col}_below")
    return F.max(
        F.when(
            (count_below < rank) & (rank <= count_below + F.col(count_col)),
            F.col(value_col),
        )
    )


def exact_median(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the exact median over ``with_counts_below`` output.

    For an even count, the two middle values are averaged.
    """
    total = F.col(f"{count_col}_total")
    lower = value_at(F.shiftright(total + 1, 1), value_col, count_col)
    upper = value_at(F.shiftright(total + 2, 1), value_col, count_col)
    return lower / 2 + upper / 2
