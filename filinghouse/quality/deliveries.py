"""Pre-load checks that preview how a delivery would change the staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.values import or_zero, all_not_null
from filinghouse.ingest.parsing import (
    filter_data_lines,
    delivered_rows,
    get_ready_files,
    refused_lines,
)
from filinghouse.operators.joins import broadcast_if_small
from filinghouse.operators.sets import union_all
from filinghouse.scratch import cut_lineage
from filinghouse.sources.feeds import TAX, Feed


def check_file_health(
    staged: DataFrame,
    lines: DataFrame,
    feed: Feed,
    max_rejected_percent: int = 5,
    max_shrink_percent: int = 10,
) -> DataFrame:
    """Compare the line counts of each validly named feed file with its staged version.

    ``finding`` is the first status that applies: ``damaged`` if too many lines are rejected,
    ``emptied`` or ``shrunk`` if loading would remove all or too many staged rows, else ``sound``.
    """
    count_inputs = {
        "data_lines": filter_data_lines(lines, feed).select("object_key"),
        "rejected_lines": refused_lines(lines, feed).select("object_key"),
        "staged_rows": staged.select("source_file"),
    }
    files = get_ready_files(lines, [feed])
    for name, file_keys in count_inputs.items():
        counts = (
            file_keys.toDF("source_file")
            .groupBy("source_file")
            .agg(F.count("*").alias(name))
        )
        files = files.join(counts, "source_file", "left").withColumn(
            name, or_zero(name)
        )

    line_count, rejected_count, staged_count = map(F.col, count_inputs)
    valid_count = line_count - rejected_count
    status = (
        F.when(rejected_count * 100 > line_count * max_rejected_percent, "damaged")
        .when((valid_count == 0) & (staged_count > 0), "emptied")
        .when(valid_count * 100 < staged_count * (100 - max_shrink_percent), "shrunk")
        .otherwise("sound")
    )
    return files.select(
        "feed",
        "source_file",
        line_count,
        rejected_count,
        valid_count.alias("delivered_rows"),
        staged_count,
        status.alias("finding"),
    )


def tax_redelivery_changes(tax: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the entities added, removed or changed by each redelivered tax file.

    File versions are compared as multisets: row order is ignored, but duplicate counts matter.
    """
    files = broadcast_if_small(cut_lineage(get_ready_files(lines, [TAX])))
    existing = tax.join(files, "source_file", "left_semi")
    staged_files = broadcast_if_small(
        cut_lineage(existing.select("source_file").distinct())
    )
    incoming = delivered_rows(lines, TAX).join(staged_files, "source_file", "left_semi")

    is_old = F.col("is_old")
    combined = union_all([existing.withColumn("is_old", F.lit(True)), incoming])
    row_counts = combined.groupBy(*TAX.schema.names).agg(
        F.count(is_old).alias("before"), F.count_if(is_old.isNull()).alias("after")
    )
    count_before = F.col("before")
    count_after = F.col("after")
    revenue = F.col("revenue")
    change_type = (
        F.when(F.sum(count_before) == 0, "added")
        .when(F.sum(count_after) == 0, "removed")
        .when(F.bool_or(count_before != count_after), "changed")
    )
    return (
        row_counts.groupBy("source_file", "reg_code")
        .agg(
            change_type.alias("change"),
            F.sum(count_before).alias("rows_before"),
            F.sum(count_after).alias("rows_after"),
            F.sum(F.when(count_before > 0, count_before * revenue)).alias(
                "revenue_before"
            ),
            F.sum(F.when(count_after > 0, count_after * revenue)).alias(
                "revenue_after"
            ),
        )
        .filter(all_not_null("change"))
    )
