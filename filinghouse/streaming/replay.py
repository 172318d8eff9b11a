"""Replay stored tables through the streaming jobs, for backfills or to test restart recovery.

All input rows are split across several batches. The job processes one batch and stops, then
resumes from its checkpoint for the next.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.scratch import new_scratch_folder
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import Feed
from filinghouse.sources.landing import write_landing_files
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import run_concurrently
from filinghouse.streaming.jobs import UpsertJob, build_feed_load_job, read_feed_stream

NUM_REPLAY_BATCHES = 2


def replay_rows(
    warehouse: Warehouse,
    dataset: Dataset,
    job_factory: Callable[..., UpsertJob],
    feeds: Sequence[Feed],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the staged rows of ``feeds`` through a job and return its target table's contents."""
    spark = warehouse.spark
    input_dir = new_scratch_folder(spark)

    def write_feed_batch(feed: Feed, batch_id: int) -> None:
        batch_df = _split_into_batches(
            dataset.staged(feed), feed.schema.names, num_batches
        )[batch_id]
        batch_df.write.parquet(f"{input_dir}/{feed.name}", mode="append")

    for batch_id in range(num_batches):
        run_concurrently(
            spark, [partial(write_feed_batch, feed, batch_id) for feed in feeds]
        )
        job = job_factory(
            warehouse, *(read_feed_stream(spark, input_dir, feed) for feed in feeds)
        )
        job.catch_up()
    return job.table.read()


def replay_files(
    warehouse: Warehouse, lines_df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> None:
    """Write a delivery to a landing zone in batches of whole files and load it as a stream."""
    landing_dir = new_scratch_folder(warehouse.spark)
    for batch_df in _split_into_batches(lines_df, ["object_key"], num_batches):
        write_landing_files(batch_df, landing_dir)
        build_feed_load_job(warehouse, landing_dir).catch_up()


def _split_into_batches(
    df: DataFrame, hash_columns: Sequence[str], num_batches: int
) -> list[DataFrame]:
    """Split rows by hash, so batches are out of event-time order and independent of file reads."""
    batch_id = F.pmod(F.xxhash64(*hash_columns), F.lit(num_batches))
    return [df.filter(batch_id == i) for i in range(num_batches)]
