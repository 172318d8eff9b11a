"""The monthly refresh: load the delivery, export the snapshots, rebuild the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.audit import is_audited
from filinghouse.functions.values import exact_sum
from filinghouse.ingest.loader import DEFAULT_OPTIONS, Loader, LoadOptions
from filinghouse.ingest.staging import export_snapshots
from filinghouse.operators.sets import union_all
from filinghouse.plans.star import rebuild_star
from filinghouse.schemas import LONG, STAR_TABLES
from filinghouse.sources.feeds import FEEDS, GENERAL, Feed
from filinghouse.sources.warehouse import StagingSource, Warehouse
from filinghouse.steps import RETRY_DELAY_SECONDS, retry_once, run_concurrently


def refresh_warehouse(
    warehouse: Warehouse,
    landing_folder: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    source: StagingSource = "snapshot",
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Refresh the warehouse from the files in the landing folder.

    The load, each snapshot export and each model build are separate steps, each retried once on
    failure. Models are rebuilt only after all three feeds have loaded. Every step is idempotent,
    so an interrupted refresh can safely be rerun.
    """
    run_with_retry = partial(retry_once, delay_seconds=retry_delay_seconds)

    def export_feed(feed: Feed) -> None:
        run_with_retry(
            f"exporting {feed.name}", lambda: export_snapshots(warehouse, [feed])
        )

    run_with_retry(
        "loading the feeds",
        lambda: Loader(warehouse, landing_folder, FEEDS, options).run(),
    )
    run_concurrently(warehouse.spark, [partial(export_feed, feed) for feed in FEEDS])
    rebuild_star(warehouse, source, attempt=run_with_retry)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, amount total and audited count of each stored staging or star table."""
    tables = [*map(warehouse.staging, FEEDS), *map(warehouse.star, STAR_TABLES)]
    return union_all(table_totals(table.name, table.read()) for table in tables)


def table_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Compute the control totals for a single feed or star table."""
    amount_exprs = {feed.name: feed.control_total() for feed in FEEDS}
    amount_exprs |= dict.fromkeys(
        ("financial_performance_fact", "tax_fact"), exact_sum("revenue")
    )
    audited_exprs = {
        GENERAL.name: F.count_if(is_audited()),
        "fy_report_dim": F.count_if("audited"),
    }
    null_long = F.lit(None).cast(LONG)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        amount_exprs.get(table_name, null_long).alias("amount_total"),
        audited_exprs.get(table_name, null_long).alias("audited_rows"),
    )
