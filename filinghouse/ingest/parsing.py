"""Parse a delivery's numbered lines (object_key, line_no, line_text) into typed rows.

Each line is validated independently, so parsing needs no shuffle and scales equally well for one
large file or many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from filinghouse import schemas
from filinghouse.functions import csv_fields
from filinghouse.sources.feeds import FEEDS, Feed

READY = "ready"
MISNAMED = "misnamed"
IGNORED = "ignored"


def classify_files(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add feed, status, year and quarter columns derived from ``object_key``.

    The status is ``ready`` if the file can be loaded, ``misnamed`` if it belongs to a feed but
    violates its naming convention, and ``ignored`` otherwise.
    """
    key = F.col("object_key")
    feed_name = F.coalesce(*(F.when(feed.owns(key), feed.name) for feed in feeds))
    feed_matches = [(feed.accepts(key), feed.period_of(key)) for feed in feeds]
    status = F.coalesce(
        *(F.when(is_match, READY) for is_match, _ in feed_matches),
        F.when(feed_name.isNull(), IGNORED).otherwise(MISNAMED),
    )
    year, quarter = (
        F.coalesce(
            *(F.when(is_match, period.get(part)) for is_match, period in feed_matches)
        ).cast("int")
        for part in ("year", "quarter")
    )
    return files.withColumns(
        {
            "feed": feed_name,
            "status": _filter_barrier(status),
            "year": year,
            "quarter": quarter,
        }
    )


def get_ready_files(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return ``feed`` and ``source_file`` for each validly named file, even if it has no valid lines."""
    return (
        classify_files(lines.select("object_key").distinct(), feeds)
        .filter(F.col("status") == READY)
        .select("feed", F.col("object_key").alias("source_file"))
    )


def filter_data_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines of the feed's validly named files, excluding headers and blank lines."""
    is_header = F.lit(feed.dialect.header) & (F.col("line_no") == 1)
    return lines.filter(
        feed.accepts(F.col("object_key")) & ~is_header & (F.trim("line_text") != "")
    )


def delivered_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's well-formed data lines into staging rows, without deduplicating."""
    key = F.col("object_key")
    return (
        _parse_and_validate(filter_data_lines(lines, feed), feed)
        .filter(F.col("reason").isNull())
        .withColumns({"source_file": key, **feed.period_of(key)})
        .select(*feed.schema.names)
    )


def refused_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's malformed data lines with their position and rejection ``reason``.

    The reason is ``encoding`` for invalid UTF-8 (replaced with U+FFFD in the output), ``shape``
    for invalid quoting or a wrong field count, and ``value`` if a field cannot be parsed, in which
    case ``bad_column`` names the leftmost such field. Most lines pass a single regex check and
    skip full parsing.
    """
    line = F.col("line_text")
    fast_path_patterns = {
        schemas.TEXT: csv_fields.ANY_FIELD,
        schemas.INT: csv_fields.SHORT_INTEGER,
        schemas.MONEY: csv_fields.SHORT_AMOUNT,
        schemas.DATE: csv_fields.build_valid_date_pattern(feed.dialect.date_formats),
    }
    is_known_valid = F.is_valid_utf8(line) & csv_fields.matches_field_patterns(
        line,
        feed.dialect.separator,
        [fast_path_patterns[field.dataType] for field in feed.csv_fields],
    )
    return (
        _parse_and_validate(
            filter_data_lines(lines, feed).filter(~is_known_valid), feed
        )
        .filter(F.col("reason").isNotNull())
        .withColumns({"feed": F.lit(feed.name), "line_text": F.make_valid_utf8(line)})
        .select("object_key", "line_no", "feed", "reason", "bad_column", "line_text")
    )


def _parse_and_validate(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns, plus ``reason`` and ``bad_column`` for malformed lines."""
    fields = feed.csv_fields
    raw = F.col("raw")
    texts = F.col("texts")
    is_well_formed = csv_fields.is_well_formed(raw, len(fields))
    unquoted = lines.withColumn(
        "raw", csv_fields.split_raw_fields(F.col("line_text"), feed.dialect.separator)
    ).withColumn("texts", F.when(is_well_formed, F.transform(raw, csv_fields.unquote)))

    parsed_columns = {
        field.name: _parse_field(texts[i], field, feed)
        for i, field in enumerate(fields)
    }
    parse_failures = [
        F.when(texts[i].isNotNull() & F.col(field.name).isNull(), field.name)
        for i, field in enumerate(fields)
        if field.dataType != schemas.TEXT
    ]
    reason = (
        F.when(~F.is_valid_utf8("line_text"), "encoding")
        .when(texts.isNull(), "shape")
        .when(F.col("bad_column").isNotNull(), "value")
    )
    return (
        unquoted.withColumns(parsed_columns)
        .withColumn(
            "bad_column", F.coalesce(*parse_failures, F.lit(None).cast(schemas.TEXT))
        )
        .withColumn("reason", _filter_barrier(reason))
    )


def _filter_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    When Spark pushes a filter toward the scan, it inlines the expressions behind its columns, which
    here would evaluate the same regexes many times per line. Pushdown stops at a generator.
    """
    return F.explode(F.array(value))


def _parse_field(text: Column, field: StructField, feed: Feed) -> Column:
    if field.dataType == schemas.TEXT:
        return text
    if field.dataType == schemas.INT:
        return csv_fields.parse_integer(text)
    if field.dataType == schemas.MONEY:
        return csv_fields.parse_euros(text, feed.nearest_euro)
    if field.dataType == schemas.DATE:
        return csv_fields.parse_date(text, feed.dialect.date_formats)
    raise TypeError(
        f"{feed.name}.{field.name}: cannot read {field.dataType.simpleString()}"
    )
