"""Definitions of the three CSV feeds: schemas, file name patterns and dialects."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from filinghouse import schemas
from filinghouse.functions.file_names import base_name, parse_quarter_numeral
from filinghouse.functions.values import exact_sum


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. Pass a column instead of a literal to vary an option per file."""

    separator: str | Column = ","
    header: bool | Column = True
    date_formats: tuple[str | Column, ...] = ("yyyy-MM-dd", "dd.MM.yyyy")


@dataclass(frozen=True)
class Feed:
    """A set of CSV files that load into one staging table.

    Attributes:
        name: The name of the staging table and of the feed's top-level folder.
        schema: The CSV fields by position, then the ``period`` columns, then ``source_file``.
        key: The business key column that identifies a row's report or entity.
        amount: The monetary column summed for control totals, if any.
        name_pattern: A regex that must match the full base name. Its groups capture the ``period``.
        period: The columns parsed from the file name.
        dialect: The CSV format options.
        nearest_euro: Round amounts to the nearest euro instead of truncating them.
    """

    name: str
    schema: StructType
    key: str
    amount: str | None = None
    name_pattern: str = r".*\.csv"
    period: tuple[str, ...] = ()
    dialect: CsvDialect = CsvDialect()
    nearest_euro: bool = False

    @property
    def csv_fields(self) -> list[StructField]:
        """The fields of a CSV line, in order."""
        return [
            field
            for field in self.schema
            if field.name not in (*self.period, "source_file")
        ]

    def owns(self, object_key: Column) -> Column:
        """Check whether the key is a CSV file under the feed's folder, at any depth."""
        return object_key.startswith(f"{self.name}/") & object_key.endswith(".csv")

    def accepts(self, object_key: Column) -> Column:
        """Check whether the file belongs to the feed and its name matches ``name_pattern``."""
        return self.owns(object_key) & base_name(object_key).rlike(self._whole_name)

    def owns_file(self, object_key: str) -> bool:
        """Apply the ``owns`` check to a single object key from a file listing."""
        return object_key.startswith(f"{self.name}/") and object_key.endswith(".csv")

    def accepts_file(self, object_key: str) -> bool:
        """Apply the ``accepts`` check to a single object key from a file listing."""
        name = object_key.rpartition("/")[2]
        return self.owns_file(object_key) and bool(
            re.fullmatch(f"(?sa){self.name_pattern}", name)
        )

    def period_of(self, object_key: Column) -> dict[str, Column]:
        """Parse the period columns from an accepted file's name."""
        name = base_name(object_key)
        columns = {}
        if "year" in self.period:
            columns["year"] = F.regexp_extract(name, self._whole_name, 1).try_cast(
                "int"
            )
        if "quarter" in self.period:
            columns["quarter"] = parse_quarter_numeral(
                F.regexp_extract(name, self._whole_name, 2)
            )
        return columns

    def control_total(self) -> Column:
        """Return an aggregate that sums the amount column, or null if the feed has none."""
        return (
            exact_sum(self.amount) if self.amount else F.lit(None).cast(schemas.MONEY)
        )

    @property
    def _whole_name(self) -> str:
        return rf"(?s)\A(?:{self.name_pattern})\z"


GENERAL = Feed("report_general_data", schemas.REPORT_GENERAL_DATA, key="report_id")

FINANCIAL = Feed(
    "report_financial_data",
    schemas.REPORT_FINANCIAL_DATA,
    key="report_id",
    amount="element_value",
    name_pattern=r"(?:4\.)?([1-9][0-9]{3})_.*\.csv",
    period=("year",),
)

TAX = Feed(
    "tax_data",
    schemas.TAX_DATA,
    key="reg_code",
    amount="revenue",
    name_pattern=r"(?:tasutud_maksud_)?([1-9][0-9]{3})_((?i:i|ii|iii|iv))_kvartal\.csv",
    period=("year", "quarter"),
    dialect=CsvDialect(separator=";"),
)

FEEDS = (GENERAL, FINANCIAL, TAX)
