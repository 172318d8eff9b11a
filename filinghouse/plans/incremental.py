"""Incremental merges that apply a delivery to stored tables without a full rebuild.

Each merge is idempotent and writes only the changed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filinghouse import schemas
from filinghouse.functions.values import all_not_null
from filinghouse.ingest.loader import Loader, LoadOptions
from filinghouse.ingest.parsing import delivered_rows, get_ready_files
from filinghouse.ingest.staging import FILES_PER_BATCH, export_snapshots
from filinghouse.operators.changes import DELETED, diff_snapshots
from filinghouse.operators.joins import broadcast_if_small, prefilter_by_keys
from filinghouse.operators.keys import with_dense_id
from filinghouse.operators.latest import latest_per_key
from filinghouse.operators.sets import union_all
from filinghouse.plans import models
from filinghouse.schemas import DATE, INT, TEXT, schema_of
from filinghouse.scratch import cut_lineage
from filinghouse.sources.feeds import FEEDS, FINANCIAL, GENERAL, TAX
from filinghouse.sources.keyed import KeyedTable
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import run_concurrently

_REPORTS_SCHEMA = schema_of(
    report_id=TEXT,
    reg_code=TEXT,
    fiscal_year=INT,
    submission_date=DATE,
    status=TEXT,
    audited=TEXT,
)
_REPORT_PRECEDENCE = ("submission_date", "reg_code", "fiscal_year", "status", "audited")

# Store the recency columns in the dimension so that a merge never has to read staging.
_ENTITIES_SCHEMA = StructType(
    [
        *schemas.ENTITY_DIM,
        *schema_of(submission_date=DATE, report_id=TEXT, year=INT, quarter=INT),
    ]
)


def current_reports(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the most recently delivered version of each report."""
    return warehouse.current("reports", _REPORTS_SCHEMA, ["report_id"])


def current_entities(warehouse: Warehouse) -> KeyedTable:
    """Return the entity dimension whose surrogate keys are stable across deliveries."""
    return warehouse.current("entity_dim", _ENTITIES_SCHEMA, ["reg_code"])


def current_financial_fact(warehouse: Warehouse) -> KeyedTable:
    """Return the financial fact table that is updated incrementally by report."""
    return warehouse.current(
        "financial_performance_fact",
        schemas.FINANCIAL_PERFORMANCE_FACT,
        ["fy_report_id"],
    )


def merge_delivery(
    warehouse: Warehouse, landing_folder: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Load the pending files and merge them into the three current tables.

    Empty tables are first backfilled from staging. The merges run before the files are staged
    and recorded, so the next run recovers from a failure at any point. Files loaded by another
    job are no longer pending, so an incrementally merged warehouse must only be loaded here.
    """
    loader = Loader(
        warehouse, landing_folder, options=LoadOptions(files_per_batch=files_per_batch)
    )
    general, financial, tax = (warehouse.read_staged(feed) for feed in FEEDS)
    reports = current_reports(warehouse)
    entities = current_entities(warehouse)
    fact = current_financial_fact(warehouse)
    if not reports.versions():
        merge_reports(reports, general)
    if not entities.versions():
        merge_entities(entities, general, tax)
    if not fact.versions():
        fact.merge(
            models.financial_performance_fact(financial, models.report_ids(general))
        )

    if pending := loader.check_pending():
        lines = loader.pending_lines()
        new_reports, new_taxes = (
            delivered_rows(lines, feed) for feed in (GENERAL, TAX)
        )
        merges = [
            lambda: merge_reports(reports, new_reports),
            lambda: merge_entities(entities, new_reports, new_taxes),
            lambda: merge_financial_fact(fact, general, financial, lines),
        ]
        run_concurrently(warehouse.spark, merges)
        for batch in loader.batches():
            loader.write(batch)
        # Record all files together: if a report spans two files, a retry must reprocess both.
        loader.record(pending)
    for table in (reports, entities, fact):
        table.compact()
    export_snapshots(warehouse)


def merge_reports(table: KeyedTable, general: DataFrame) -> None:
    """Upsert reports by id. Incoming reports are corrections, so they overwrite even newer rows."""
    valid_reports = general.filter(all_not_null("report_id"))
    table.merge(latest_per_key(valid_reports, ["report_id"], _REPORT_PRECEDENCE))


def merge_entities(table: KeyedTable, general: DataFrame, tax: DataFrame) -> None:
    """Upsert the entity dimension from new report and tax rows.

    Existing entities keep their ids and new ones get the next available ids. The most recent
    attributes take precedence, so late-arriving data never overwrites newer values.
    """
    structs = {
        "report": F.struct(*models.REPORT_RECENCY_ORDER),
        "tax": F.struct(*models.TAX_RECENCY_ORDER),
    }
    has_reg_code = all_not_null("reg_code")
    incoming = models.latest_attributes(
        general.filter(has_reg_code), tax.filter(has_reg_code)
    )
    stored = table.read()
    joined = incoming.select(
        "reg_code", *(v.alias(f"new_{k}") for k, v in structs.items())
    ).join(
        stored.select(
            "reg_code", "entity_id", *(v.alias(f"old_{k}") for k, v in structs.items())
        ),
        "reg_code",
        "left",
    )
    is_new = F.col("entity_id").isNull()
    is_updated = (F.col("new_report") > F.col("old_report")) | (
        F.col("new_tax") > F.col("old_tax")
    )
    changed = cut_lineage(
        joined.filter(is_new | is_updated)
        .withColumns(
            {source: F.greatest(f"new_{source}", f"old_{source}") for source in structs}
        )
        .select("entity_id", "reg_code", "report.*", "tax.*")
    )
    inserts = with_dense_id(
        changed.filter(is_new).drop("entity_id"),
        "entity_id",
        after=_get_max_id(stored, "entity_id"),
    )
    table.merge(changed.filter(~is_new).unionByName(inserts))


def merge_financial_fact(
    table: KeyedTable, general: DataFrame, financial: DataFrame, lines: DataFrame
) -> DataFrame:
    """Merge a delivery into the fact table and return the per-report ``diff_snapshots`` result.

    ``general`` and ``financial`` are the staging data from before the delivery, needed because
    rows omitted from a redelivered file also affect their report. Affected reports are recomputed
    from all their rows, since a maximum can decrease. Measures are aggregated map-side, so a very
    large report's rows are never shuffled to a single task.
    """
    files = broadcast_if_small(
        cut_lineage(get_ready_files(lines, [GENERAL, FINANCIAL]))
    )
    affected_dfs, updated_dfs = [], []
    for feed, staged, columns in (
        (GENERAL, general, ["report_id", "reg_code"]),
        (FINANCIAL, financial, ["report_id", "element_eng", "element_value"]),
    ):
        replaced_files = files.filter(F.col("feed") == feed.name)
        incoming = cut_lineage(delivered_rows(lines, feed).select(*columns))
        affected_dfs += [
            incoming,
            staged.join(replaced_files, "source_file", "left_semi"),
        ]
        retained = staged.join(replaced_files, "source_file", "left_anti")
        updated_dfs.append(retained.select(*columns).unionByName(incoming))

    ids = union_all(df.select("report_id") for df in affected_dfs).filter(
        all_not_null("report_id")
    )
    ids = cut_lineage(ids.distinct())
    affected_ids = broadcast_if_small(ids)
    reports, line_items = updated_dfs
    reports = reports.join(affected_ids, "report_id", "left_semi")
    line_items = prefilter_by_keys(line_items, ids, "report_id")
    new_facts = cut_lineage(
        models.report_measures(line_items, models.report_ids(reports))
    )

    stored = table.read()
    old_facts = stored.join(
        affected_ids.toDF("fy_report_id"), "fy_report_id", "left_semi"
    )
    changes = cut_lineage(
        diff_snapshots(
            _collapse_facts_by_report(old_facts),
            _collapse_facts_by_report(new_facts),
            "fy_report_id",
        )
    )
    upserts = with_dense_id(
        new_facts.join(changes, "fy_report_id", "left_semi"),
        "financial_performance_id",
        after=_get_max_id(stored, "financial_performance_id"),
    )
    deletes = changes.filter(F.col("action") == DELETED).select("fy_report_id")
    table.merge(
        union_all([upserts, deletes]), F.col("financial_performance_id").isNull()
    )
    return changes


def _collapse_facts_by_report(facts: DataFrame) -> DataFrame:
    """Deduplicate to one row per report plus a row count. A report's facts differ only by id."""
    return facts.groupBy("fy_report_id").agg(
        F.count("*").alias("rows"),
        *(F.max(name).alias(name) for name in schemas.MEASURE_LABELS),
    )


def _get_max_id(df: DataFrame, name: str) -> int:
    return df.agg(F.max(name)).first()[0] or 0
