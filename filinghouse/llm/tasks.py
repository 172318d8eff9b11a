"""Helpers for running NumPy code inside Spark tasks on chunks of bounded size."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filinghouse.llm.arrays import lengths_to_bounds
from filinghouse.steps import InputError
from filinghouse.workers import distribute_package

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

CHUNK_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 512 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_VALUES_PER_SLICE = 1 << 14
# Fan-in at each level of the tree aggregation. The last level merges all remaining partial sums.
_FAN_INS = (16, 128, 1 << 31)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def chunk_batches(
    batches: Batches, column: str | int = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with about ``size`` bytes or list elements in ``column``.

    Rows are never split, so a task needs enough memory for one chunk or for its largest row.
    """
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_bounds(pc.fill_null(length_fn(values), 0).to_numpy() + 1)[
            :-1
        ]
        chunk_starts = np.flatnonzero(np.diff(offsets // size, prepend=-1))
        for start, n_rows in zip(
            chunk_starts, np.diff(chunk_starts, append=len(batch))
        ):
            yield batch.slice(start, n_rows)


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition. It must yield columns in ``schema`` order.

    If the session has no Arrow batch size configured, set one suited to long texts. The setting
    must persist after this call, because Spark only reads it when the result is evaluated.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    distribute_package(spark)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in partition_fn(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to chunks of ``input_col``."""
    computed_schema = StructType.fromDDL(schema)
    input_df = df.select(input_col.alias(f"source_{uuid.uuid4().hex}"), "*").drop(
        *computed_schema.names
    )

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, 0, chunk_size):
            yield [*chunk.columns[1:], *compute_fn(chunk.column(0))]

    # Rename columns by position, since Spark cannot pass a column with a dot in its name to Python.
    renamed_df = input_df.toDF(*(f"column_{i}" for i in range(len(input_df.columns))))
    return map_partitions(
        renamed_df,
        append_columns,
        StructType(input_df.schema.fields[1:] + computed_schema.fields),
    )


def filter_in_chunks(
    df: DataFrame, input_col: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by applying ``predicate`` to chunks of ``input_col``, preserving all columns."""
    mask_col = f"passed_{uuid.uuid4().hex}"
    flagged_df = with_computed_columns(
        df, input_col, lambda values: [predicate(values)], f"{mask_col} boolean"
    )
    return flagged_df.where(mask_col).drop(mask_col)


def sum_over_partitions(
    df: DataFrame,
    accumulate_fn: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Accumulate each partition into a zero-filled array and return the sum of those arrays.

    The arrays are summed slice by slice with a tree aggregation, so the driver collects only one.
    """

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        partial_sum = np.zeros(shape, dtype)
        accumulate_fn(partial_sum, batches)
        for offset in range(0, partial_sum.size, _VALUES_PER_SLICE):
            values = partial_sum.reshape(-1)[offset : offset + _VALUES_PER_SLICE]
            if values.any():
                yield [offset], [values.tobytes()]

    def sum_slices(group: pa.Table) -> pa.Table:
        parts = group.sort_by("task")["values"]
        values = sum(np.frombuffer(part.as_buffer(), dtype) for part in parts)
        offset = group["first"][0].as_py()
        task_group = group["task_group"][0].as_py()
        return pa.table(
            {"first": [offset], "values": [values.tobytes()], "task": [task_group]}
        )

    slices = map_partitions(df, aggregate_partition, "first long, values binary")
    slices = slices.withColumn("task", F.spark_partition_id().cast("long"))
    for fan_in in _FAN_INS:
        grouped = slices.withColumn("task_group", F.floor(F.col("task") / fan_in))
        slices = grouped.groupBy("first", "task_group").applyInArrow(
            sum_slices, slices.schema
        )

    total = np.zeros(shape, dtype)
    for offset, values in slices.select("first", "values").collect():
        total.reshape(-1)[offset : offset + _VALUES_PER_SLICE] = np.frombuffer(
            values, dtype
        )
    return total


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a bounded-size model, raising ``InputError`` if it exceeds the broadcast limit."""
    buffers: list[pickle.PickleBuffer] = []
    size = len(pickle.dumps(model, 5, buffer_callback=buffers.append))
    size += sum(buffer.raw().nbytes for buffer in buffers)
    if size > MAX_BROADCAST_BYTES:
        raise InputError(
            f"a model of {size >> 20} MB is too large to send to every executor"
        )
    return spark.sparkContext.broadcast(model)
