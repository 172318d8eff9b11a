"""Warehouse layout: namespaces, tables and directories under a single root."""

import uuid
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filinghouse.schemas import (
    BINARY,
    INT,
    LONG,
    STAR_TABLES,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from filinghouse.scratch import new_scratch_folder
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.editions import replace_edition
from filinghouse.sources.feeds import Feed
from filinghouse.sources.keyed import KeyedTable
from filinghouse.sources.paths import full_uri
from filinghouse.sources.tables import Table

# Source of staged rows: this warehouse's tables or snapshots, or another warehouse's snapshots.
StagingSource = Literal["table", "snapshot"] | Dataset

_RAW_LINES_SCHEMA = schema_of(
    object_key=TEXT, line_no=LONG, feed=TEXT, delivery_no=INT, line_bytes=BINARY
)
_REJECTED_LINES_SCHEMA = schema_of(
    object_key=TEXT,
    line_no=LONG,
    feed=TEXT,
    reason=TEXT,
    bad_column=TEXT,
    line_text=TEXT,
)
_LOADED_FILES_SCHEMA = schema_of(
    object_key=TEXT,
    feed=TEXT,
    status=TEXT,
    byte_count=LONG,
    modified_at=TIMESTAMP,
    delivery_no=INT,
    finished_at=TIMESTAMP,
)
_VALIDATED_FILES_SCHEMA = schema_of(
    object_key=TEXT,
    byte_count=LONG,
    modified_at=TIMESTAMP,
    delivery_no=INT,
    rows_before=LONG,
    data_lines=LONG,
    good_lines=LONG,
    verdict=TEXT,
    judged_at=TIMESTAMP,
)
_ROLLED_BACK_DELIVERIES_SCHEMA = schema_of(delivery_no=INT, undone_at=TIMESTAMP)
_DOCUMENTS_SCHEMA = schema_of(_id=TEXT, value=TEXT)


class Warehouse:
    """Provides access to all tables and directories that the jobs write to.

    There are four namespaces: ``staging`` for loaded feeds and their audit trail,
    ``star_schema`` for full-refresh models, ``current`` for tables maintained by upsert,
    and ``published`` for results. Warehouses that share a catalog each need a unique
    ``suffix``, which is appended to these names. Tables are stored in ``file_format``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        suffix: str = "",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = full_uri(spark, root)
        self.suffix = suffix
        self.file_format = file_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_folder(spark), suffix=f"_{uuid.uuid4().hex[:12]}")

    def folder(self, name: str) -> str:
        """Return the path of a warehouse directory that is not a catalog table."""
        return f"{self.root}/{name}"

    def staging(self, feed: Feed) -> Table:
        """Return a feed's typed staging table, partitioned by source file for per-file reloads."""
        return self._table("staging", feed.name, feed.schema, file_column="source_file")

    @property
    def archive(self) -> Table:
        """The raw bytes of every line of every feed file, per delivery."""
        partition_by = ("feed", "delivery_no")
        return self._table(
            "staging",
            "raw_lines",
            _RAW_LINES_SCHEMA,
            partition_by,
            file_column="object_key",
        )

    @property
    def quarantine(self) -> Table:
        """Lines rejected during loading, with the rejection reason."""
        return self._table(
            "staging",
            "rejected_lines",
            _REJECTED_LINES_SCHEMA,
            ("feed",),
            file_column="object_key",
        )

    @property
    def ledger(self) -> Table:
        """Load history, with one row per processed file version."""
        return self._table("staging", "loaded_files", _LOADED_FILES_SCHEMA, ("feed",))

    @property
    def verdicts(self) -> Table:
        """Validation results, with one row per accepted or rejected file version and the reason."""
        return self._table(
            "staging", "judged_files", _VALIDATED_FILES_SCHEMA, ("verdict",)
        )

    @property
    def undone_deliveries(self) -> Table:
        """Deliveries that were rolled back. Their files remain in the archive."""
        return self._table(
            "staging", "undone_deliveries", _ROLLED_BACK_DELIVERIES_SCHEMA
        )

    @property
    def snapshots(self) -> Dataset:
        """Full Parquet snapshots of the staging tables, for readers without catalog access."""
        return Dataset(self.spark, self.folder("snapshots"))

    def read_staged(self, feed: Feed, source: StagingSource = "table") -> DataFrame:
        """Read a feed from its staging table or from a snapshot."""
        if isinstance(source, Dataset):
            return source.staged(feed)
        if source == "table":
            return self.staging(feed).read()
        if source == "snapshot":
            return self.snapshots.staged(feed)
        raise ValueError(f"source must be 'table' or 'snapshot', not {source!r}")

    def write_snapshot(self, feed: Feed, df: DataFrame) -> None:
        """Overwrite a feed's snapshot, preserving the previous version on failure."""
        replace_edition(df, self.snapshots.path(feed.name))

    def write_model(self, name: str, df: DataFrame) -> None:
        """Overwrite a star schema table, preserving the previous version on failure."""
        self.star(name).overwrite(df)

    def star(self, name: str) -> Table:
        """Return a dimension or fact table of the star schema."""
        return self._table("star_schema", name, STAR_TABLES[name])

    def current(
        self, name: str, schema: StructType, key_columns: Sequence[str]
    ) -> KeyedTable:
        """Return a keyed table that deliveries or streams are upserted into."""
        return KeyedTable(self._table("current", name, schema), key_columns)

    def published(self, name: str, schema: StructType) -> Table:
        """Return a result table that is overwritten in full."""
        return self._table("published", name, schema)

    @property
    def documents(self) -> KeyedTable:
        """The audit counts as ``{_id, value}`` JSON documents."""
        aggregates = self._table(
            "published", "aggregates", _DOCUMENTS_SCHEMA, file_format="json"
        )
        return KeyedTable(aggregates, ["_id"])

    def _table(
        self,
        namespace: str,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...] = (),
        file_format: str | None = None,
        file_column: str | None = None,
    ) -> Table:
        namespace = namespace + self.suffix
        file_format = file_format or self.file_format
        return Table(
            self.spark,
            self.root,
            namespace,
            name,
            schema,
            partition_by,
            file_format,
            file_column,
        )
