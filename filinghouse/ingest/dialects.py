"""CSV dialect detection for files whose format the sender does not specify.

Detection uses every line of a file, so a few malformed lines at the start cannot skew the result.
Match counts are partially aggregated per file before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse import schemas
from filinghouse.functions import csv_fields
from filinghouse.ingest.parsing import delivered_rows
from filinghouse.operators.joins import broadcast_if_small
from filinghouse.operators.sets import union_all
from filinghouse.scratch import cut_lineage
from filinghouse.sources.feeds import FEEDS, CsvDialect, Feed

# Ties between date formats or separators resolve to the first candidate listed.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "dd.MM.yyyy",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "yyyy/MM/dd",
    "dd-MM-yyyy",
)


def detect_dialects(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return object_key, separator, has_header and date_format for each file with a valid name.

    Picks the separator that yields the expected field count on the most lines, falling back to
    the feed's default if none match. Picks the date format that parses the most values, or null
    if none parse. Line 1 is treated as a header unless it is a valid data row.
    """
    dialects = cut_lineage(
        union_all(_detect_feed_dialects(lines, feed) for feed in feeds)
    )
    first_lines = _strip_byte_order_mark(lines.filter(F.col("line_no") == 1))
    header_candidates = cut_lineage(first_lines.join(dialects, "object_key"))
    header_candidates = header_candidates.withColumn("has_header", F.lit(False))
    headerless_files = union_all(
        delivered_rows(header_candidates, use_per_file_dialect(feed)).select(
            F.col("source_file").alias("object_key")
        )
        for feed in feeds
    )
    return cut_lineage(
        dialects.join(
            headerless_files.withColumn("has_header", F.lit(False)),
            "object_key",
            "left",
        )
        .fillna({"has_header": True})
        .select("object_key", "separator", "has_header", "date_format")
    )


def with_dialects(lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """Join each line to its file's dialect columns, for use with ``use_per_file_dialect``."""
    return _strip_byte_order_mark(lines).join(
        broadcast_if_small(dialects), "object_key"
    )


def use_per_file_dialect(feed: Feed) -> Feed:
    """Return a feed that reads its dialect from columns, so one pass can parse mixed dialects."""
    # The feed's default date formats are unambiguous, so they remain valid for every file.
    date_formats = (*feed.dialect.date_formats, F.col("date_format"))
    return replace(
        feed, dialect=CsvDialect(F.col("separator"), F.col("has_header"), date_formats)
    )


def _detect_feed_dialects(lines: DataFrame, feed: Feed) -> DataFrame:
    line, fields = F.col("line_text"), feed.csv_fields
    candidates = list(dict.fromkeys((feed.dialect.separator, *csv_fields.SEPARATORS)))
    field_patterns = [csv_fields.ANY_FIELD] * len(fields)
    match_flags = F.array(
        *(
            csv_fields.matches_field_patterns(line, sep, field_patterns)
            for sep in candidates
        )
    )
    feed_lines = _strip_byte_order_mark(lines.filter(feed.accepts(F.col("object_key"))))
    feed_lines = feed_lines.withColumn("fits", match_flags)
    sep_matches = {sep: F.col("fits")[i] for i, sep in enumerate(candidates)}
    separator = _pick_most_frequent(
        {sep: F.count_if(is_match) for sep, is_match in sep_matches.items()}
    )

    date_format = F.lit(None).cast(schemas.TEXT)
    if date_indices := [
        i for i, field in enumerate(fields) if field.dataType == schemas.DATE
    ]:
        # Exploding to one row per date field scales all separator match counts equally.
        raw_fields = F.coalesce(
            *(
                F.when(is_match, csv_fields.split_raw_fields(line, sep))
                for sep, is_match in sep_matches.items()
            )
        )
        raw_dates = F.explode(F.array(*(F.get("raw", i) for i in date_indices)))
        feed_lines = feed_lines.withColumn("raw", raw_fields).withColumn(
            "date", raw_dates
        )
        date_text = csv_fields.unquote(F.col("date"))
        date_format = _pick_most_frequent(
            {
                fmt: F.count(csv_fields.parse_date(date_text, [fmt]))
                for fmt in DATE_FORMATS
            }
        )
    return feed_lines.groupBy("object_key").agg(
        F.coalesce(separator, F.lit(candidates[0])).alias("separator"),
        date_format.alias("date_format"),
    )


def _pick_most_frequent(counts: Mapping[str, Column]) -> Column:
    """Return the first candidate with the highest count, or null if all counts are zero."""
    max_count = F.greatest(*counts.values(), F.lit(1))
    return F.coalesce(
        *(F.when(count == max_count, candidate) for candidate, count in counts.items())
    )


def _strip_byte_order_mark(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    has_bom = (F.col("line_no") == 1) & text.startswith(csv_fields.BYTE_ORDER_MARK)
    return lines.withColumn(
        "line_text", F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)
    )
