"""Upserts and deletes by key for file-based tables, which do not support ``MERGE INTO``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filinghouse.operators.joins import lookup_join
from filinghouse.schemas import BOOLEAN, LONG, schema_of
from filinghouse.sources.tables import Table

MAX_VERSIONS = 16
# The base (oldest) version is rewritten only once the deltas reach this fraction of its row count.
COMPACTION_RATIO = 0.25


class KeyedTable:
    """A merge-on-read table updated by key, at a cost proportional to the size of the change.

    Each merge adds one ``version`` partition with the rows of the changed keys, and a key's
    current rows are those in its latest version. Existing rows are not rewritten, so merges are
    idempotent and an interrupted merge loses no data. Keys must be non-null, and concurrent
    writers are not supported.
    """

    def __init__(self, table: Table, key: Sequence[str]):
        self.key = list(key)
        self.columns = table.schema.names
        schema = StructType([*table.schema, *schema_of(deleted=BOOLEAN, version=LONG)])
        self.table = replace(table, schema=schema, partition_by=("version",))

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        self.table.create_if_absent()
        partitions = self.table.spark.sql(
            f"SHOW PARTITIONS {self.table.full_name}"
        ).collect()
        return sorted(int(row.partition.removeprefix("version=")) for row in partitions)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, isolated from later merges until compaction."""
        return (
            self._newest(self.versions())
            .filter(F.col("deleted").isNull())
            .select(*self.columns)
        )

    def merge(self, changes: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert ``changes`` by key, deleting the keys whose rows match ``delete_where``."""
        is_deleted = F.lit(None) if delete_where is None else F.when(delete_where, True)
        version = max(self.versions(), default=0) + 1
        self.table.overwrite(
            changes.withColumns(
                {"deleted": is_deleted.cast(BOOLEAN), "version": F.lit(version)}
            )
        )

    def compact(self, max_versions: int = MAX_VERSIONS) -> None:
        """Compact the table if it has more than ``max_versions`` versions.

        The base version holds most rows and is left untouched while the deltas are relatively small.
        """
        versions = self.versions()
        if len(versions) <= max_versions:
            return
        if max_versions > 1 and self._changes_are_small(versions[0]):
            versions = versions[1:]
            self.merge(self._newest(versions), delete_where=F.col("deleted"))
        else:
            self.merge(self.read())
        # Remove the oldest versions first so that an interruption cannot restore a deleted key.
        for version in versions:
            self.table.empty_partitions([(version,)])

    def _newest(self, versions: Sequence[int]) -> DataFrame:
        """Return each key's latest rows or tombstone among the given versions."""
        version = F.col("version")
        df = self.table.read().filter(version.isin(versions))
        if len(versions) < 2:
            return df
        # The base version holds most rows; only keys changed since then need a lookup.
        keyed_df = df.withColumn("row_key", F.struct(*self.key))
        deltas_by_key = keyed_df.filter(version > versions[0]).groupBy("row_key")
        latest_versions = deltas_by_key.agg(F.max(version).alias("newest"))
        return lookup_join(keyed_df, latest_versions, "row_key").filter(
            version == F.coalesce("newest", version)
        )

    def _changes_are_small(self, base_version: int) -> bool:
        is_base = F.col("version") == base_version
        base_count, delta_count = (
            self.table.read().agg(F.count_if(is_base), F.count_if(~is_base)).first()
        )
        return delta_count < COMPACTION_RATIO * base_count
