"""Catalog tables with a declared schema."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from filinghouse.functions.file_names import file_id, compute_file_id
from filinghouse.schemas import TEXT
from filinghouse.session import parquet_options
from filinghouse.sources.editions import CURRENT_EDITION, replace_edition
from filinghouse.sources.paths import full_uri, make_folder, path_exists, write_bytes
from filinghouse.steps import InputError

FILE_ID = "file_id"

_PARTITIONS_PER_STATEMENT = 200
# Marker file that distinguishes table directories created by this library from any others.
_OWNERSHIP_MARKER = "_filinghouse"

_claimed_namespaces: WeakKeyDictionary[SparkSession, set[tuple[str, str]]] = (
    WeakKeyDictionary()
)


def file_partition_filter(object_keys: Iterable[str]) -> Column:
    """Build a partition filter for the given source files, for tables with a ``file_column``."""
    return F.expr(
        f"{FILE_ID} IN ({', '.join(repr(compute_file_id(key)) for key in object_keys) or 'NULL'})"
    )


@dataclass(frozen=True)
class Table:
    """A catalog table stored at ``<root>/<namespace>/<name>`` and created on first use.

    Without a metastore, catalog entries are lost when the session ends, so later sessions
    re-register the existing directory. If ``file_column`` is set, the table is also partitioned
    by the source file named in that column, nested under the ``partition_by`` partitions.
    """

    spark: SparkSession
    root: str
    namespace: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    file_column: str | None = None

    @property
    def full_name(self) -> str:
        """The quoted, namespace-qualified table name for use in SQL."""
        return f"`{self.namespace}`.`{self.name}`"

    @property
    def location(self) -> str:
        """The table's storage directory."""
        return f"{self.root}/{self.namespace}/{self.name}"

    def is_stored(self) -> bool:
        """Return whether the table exists in storage, from this session or an earlier one."""
        return path_exists(self.spark, self.location)

    def create_if_absent(self) -> None:
        """Register the namespace and the table in the catalog."""
        self._claim_namespace()
        if self.spark.catalog.tableExists(self.full_name):
            return
        columns_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self._stored_schema
        )
        create_sql = f"CREATE TABLE IF NOT EXISTS {self.full_name} ({columns_ddl}) USING {self.file_format}"
        options = {"partitionOverwriteMode": "dynamic", **parquet_options(self.spark)}
        table_clauses = f"OPTIONS ({', '.join(f'{key!r} {value!r}' for key, value in options.items())}) "
        table_clauses += f"PARTITIONED BY ({', '.join(self._partitions)})"
        is_new = not self.is_stored()
        if not self._partitions:
            make_folder(
                self.spark, current_path := f"{self.location}/{CURRENT_EDITION}"
            )
            self.spark.sql(f"{create_sql} LOCATION ?", [current_path])
        elif is_new:
            self.spark.sql(f"{create_sql} {table_clauses}")
        else:
            self.spark.sql(f"{create_sql} {table_clauses} LOCATION ?", [self.location])
            self.spark.catalog.recoverPartitions(self.full_name)
        if is_new:
            write_bytes(self.spark, f"{self.location}/{_OWNERSHIP_MARKER}", b"")

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the table in declared column order, with an optional partition filter."""
        self.create_if_absent()
        df = self.spark.table(self.full_name)
        return (df if partition_filter is None else df.filter(partition_filter)).to(
            self.schema
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self._insert(df, overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        Existing data remains readable until the write completes.
        """
        self._insert(df, overwrite=True)

    def replace_where(self, df: DataFrame, partition_filter: Column) -> None:
        """Replace the contents of all partitions matching ``partition_filter`` with ``df``.

        Dynamic overwrite leaves stale files in partitions that receive no rows. Comparing file
        listings identifies those partitions without recomputing ``df``.
        """
        previous_files = set(
            self.read(partition_filter).inputFiles() if self.is_stored() else ()
        )
        self.overwrite(df)
        if previous_files:
            stale_files = previous_files.intersection(
                self.read(partition_filter).inputFiles()
            )
            self.empty_partitions({self._partition_of(path) for path in stale_files})

    def empty_partitions(self, partition_values: Iterable[Sequence[object]]) -> None:
        """Delete all rows from the given partitions. The partitions need not exist."""
        self.create_if_absent()
        partition_spec = (
            "PARTITION (" + ", ".join(f"{name} = ?" for name in self._partitions) + ")"
        )
        nulls = ", ".join(["NULL"] * len(self._data_fields))
        truncate_sql = f"INSERT OVERWRITE {self.full_name} {partition_spec} SELECT {nulls} WHERE false"
        for batch in batched(partition_values, _PARTITIONS_PER_STATEMENT):
            if not self._is_managed():
                # Dropping an external partition keeps its files, which a later session would recover.
                for values in batch:
                    self.spark.sql(truncate_sql, list(values))
            self.spark.sql(
                f"ALTER TABLE {self.full_name} DROP IF EXISTS {', '.join([partition_spec] * len(batch))}",
                [value for values in batch for value in values],
            )

    def check_droppable(self) -> None:
        """Raise ``InputError`` if the table directory was not created by this library."""
        self._claim_namespace()
        if self.is_stored() and not path_exists(
            self.spark, f"{self.location}/{_OWNERSHIP_MARKER}"
        ):
            raise InputError(
                f"{self.location} is not marked as our own table, so it is left alone"
            )

    def drop(self) -> None:
        """Drop the table and its data if it exists, regardless of which session created it."""
        self.check_droppable()
        # Dropping an external table only removes its metadata, so delete the data first.
        if self.is_stored() and not self._partitions:
            self.overwrite(self.spark.createDataFrame([], self.schema))
        elif self.is_stored() and not self._is_managed():
            self.empty_partitions(
                {self._partition_of(path) for path in self.read().inputFiles()}
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")

    @property
    def _partitions(self) -> tuple[str, ...]:
        return (*self.partition_by, FILE_ID) if self.file_column else self.partition_by

    @property
    def _data_fields(self) -> list[StructField]:
        return [field for field in self.schema if field.name not in self.partition_by]

    @property
    def _stored_schema(self) -> StructType:
        """The schema in catalog order (partition columns last), as inserts resolve by position."""
        full_schema = StructType([*self.schema, StructField(FILE_ID, TEXT)])
        return StructType(
            self._data_fields + [full_schema[name] for name in self._partitions]
        )

    def _is_managed(self) -> bool:
        catalog, name = self.spark.catalog, self.full_name
        return (
            catalog.tableExists(name) and catalog.getTable(name).tableType == "MANAGED"
        )

    def _partition_of(self, file_uri: str) -> tuple[str, ...]:
        # Partition values are escaped twice: once in the directory name and again in the URI.
        partition_dirs = unquote(file_uri).split("/")[-1 - len(self._partitions) : -1]
        return tuple(unquote(dir_name.partition("=")[2]) for dir_name in partition_dirs)

    def _claim_namespace(self) -> None:
        claimed = _claimed_namespaces.setdefault(self.spark, set())
        if (self.root, self.namespace) in claimed:
            return
        expected_uri = full_uri(self.spark, f"{self.root}/{self.namespace}")
        if not self.spark.catalog.databaseExists(self.namespace):
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION ?",
                [expected_uri],
            )
        actual_uri = unquote(self.spark.catalog.getDatabase(self.namespace).locationUri)
        if full_uri(self.spark, actual_uri) != expected_uri:
            raise InputError(
                f"namespace {self.namespace} belongs to another warehouse: {actual_uri}"
            )
        claimed.add((self.root, self.namespace))

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        self.create_if_absent()
        missing_columns = set(self.schema.names) - set(df.columns)
        if missing_columns:
            raise ValueError(
                f"rows for {self.full_name} lack the columns {sorted(missing_columns)}"
            )
        if self.file_column:
            df = df.withColumn(FILE_ID, file_id(F.col(self.file_column)))
        df = df.to(self._stored_schema)
        if overwrite and not self._partitions:
            replace_edition(df, self.location, self.file_format)
        else:
            df.write.insertInto(self.full_name, overwrite=overwrite)
        # Streaming writes use a separate session, leaving this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.full_name)
