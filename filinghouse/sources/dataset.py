"""Reader for a folder of Parquet tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filinghouse import schemas
from filinghouse.sources.feeds import FINANCIAL, GENERAL, TAX, Feed


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a folder, such as warehouse snapshots, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}.parquet"

    def staged(self, feed: Feed) -> DataFrame:
        """Read a feed's staging table."""
        return self._read(feed.name, feed.schema)

    @property
    def general(self) -> DataFrame:
        """Annual report metadata: filing entity, reporting period and audit status."""
        return self.staged(GENERAL)

    @property
    def financial(self) -> DataFrame:
        """Financial figures from the annual reports, one per row."""
        return self.staged(FINANCIAL)

    @property
    def tax(self) -> DataFrame:
        """Taxes, revenue and employee count per entity and quarter."""
        return self.staged(TAX)

    @property
    def feed_lines(self) -> DataFrame:
        """A delivery that has not been loaded yet, with one row per line of each file."""
        return self._read("feed_lines", schemas.FEED_LINES)

    @property
    def landing_lines(self) -> DataFrame:
        """The deliveries after ``feed_lines``, numbered from 2, as the raw bytes of each line."""
        return self._read("landing_lines", schemas.LANDING_LINES)

    @property
    def audit_thresholds(self) -> DataFrame:
        """Audit threshold scenarios to compare."""
        return self._read("audit_thresholds", schemas.AUDIT_THRESHOLDS)

    @property
    def price_index(self) -> DataFrame:
        """The price index for each year."""
        return self._read("price_index", schemas.PRICE_INDEX)

    @property
    def term_glossary(self) -> DataFrame:
        """English translations of the coded values in the feeds."""
        return self._read("term_glossary", schemas.TERM_GLOSSARY)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table_name))
            .select(*schema.names)
        )
