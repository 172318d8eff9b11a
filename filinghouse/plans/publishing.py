"""Report counts by audit status, published as CSV and as keyed documents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.audit import document_id
from filinghouse.operators.changes import DELETED, diff_snapshots
from filinghouse.schemas import INT, LONG, TEXT, schema_of
from filinghouse.sources.feeds import GENERAL
from filinghouse.sources.warehouse import StagingSource, Warehouse

_COUNTS_SCHEMA = schema_of(fiscal_year=INT, audited=TEXT, report_count=LONG)
_EXPORT_FOLDER = "exports/audit_counts"

# By default, Spark's CSV writer trims whitespace and escapes quotes with a backslash.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def audit_counts(general: DataFrame) -> DataFrame:
    """Count staged reports by fiscal year and raw audit status, treating empty strings as null."""
    audited = F.nullif(F.col("audited"), F.lit("")).alias("audited")
    return general.groupBy("fiscal_year", audited).agg(
        F.count("*").alias("report_count")
    )


def audit_documents(counts: DataFrame) -> DataFrame:
    """Convert each count to an ``{_id, value}`` document. Consumers expect a string value."""
    value = F.col("report_count").cast("string")
    return counts.select(document_id().alias("_id"), value.alias("value"))


def export_counts(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Overwrite the CSV export of the counts and read it back."""
    folder = warehouse.folder(_EXPORT_FOLDER)
    counts.write.csv(folder, mode="overwrite", **LOSSLESS_CSV_OPTIONS)
    return warehouse.spark.read.csv(
        folder, _COUNTS_SCHEMA, multiLine=True, **LOSSLESS_CSV_OPTIONS
    )


def sync_documents(warehouse: Warehouse, documents: DataFrame) -> None:
    """Insert, update and delete stored documents by ``_id`` to match ``documents``."""
    target = warehouse.documents
    changes = diff_snapshots(target.read(), documents, "_id")
    target.merge(
        changes.select("_id", "after.value", "action"), F.col("action") == DELETED
    )


def publish_counts(warehouse: Warehouse, source: StagingSource = "table") -> None:
    """Run the monthly audit job, then compact so that each document is stored exactly once."""
    exported = export_counts(
        warehouse, audit_counts(warehouse.read_staged(GENERAL, source))
    )
    sync_documents(warehouse, audit_documents(exported))
    warehouse.documents.compact(max_versions=1)


def copy_documents(
    warehouse: Warehouse, sink_format: str, options: Mapping[str, str]
) -> None:
    """Write the published documents to an external sink through its Spark connector.

    The target is overwritten, so it keeps no duplicates or stale documents for deleted groups.
    """
    warehouse.documents.read().write.save(
        format=sink_format, mode="overwrite", **options
    )
