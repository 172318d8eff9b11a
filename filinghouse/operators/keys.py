"""Dense surrogate keys without a single-partition window."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.scratch import materialize


def with_dense_id(
    df: DataFrame, id_col: str, order_by: Sequence[str] = (), after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive ids starting at ``after + 1``.

    The input is materialized first, one file per partition, so retried tasks see the same rows
    that were counted. Each id is the row's index in its file, offset by the row counts of the
    preceding files. Only these counts are collected, and they require no data columns. A unique
    ``order_by`` makes the ids deterministic at the cost of a sort; omitting it avoids a shuffle.
    """
    materialized = materialize(
        df.orderBy(*order_by) if order_by else df, release_shuffles=False
    )
    partition_id = F.split_part("_metadata.file_name", F.lit("-"), F.lit(2)).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())

    ordered_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    # Encode the offsets as JSON so the plan has one literal regardless of the partition count.
    offsets_json = json.dumps(list(accumulate(ordered_counts, initial=after + 1)))
    offset = F.from_json(F.lit(offsets_json), "array<long>")[partition_id]
    return materialized.select(
        (offset + F.col("_metadata.row_index")).alias(id_col), *df.columns
    )
