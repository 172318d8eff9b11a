"""Format chat turns as training text with a loss mask, and parse that text back into turns.

A formatted conversation is the concatenation of its formatted turns. A long conversation can
therefore stay split into parts, and no single row needs to hold all of it.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filinghouse.llm.chat_layouts import make_turn
from filinghouse.llm.expressions import let
from filinghouse.llm.tasks import Batches, Columns, map_partitions
from filinghouse.scratch import materialize
from filinghouse.steps import InputError

MAX_ROW_BYTES = 16 << 20

_ESCAPE_CHAR = "\\"
# Approximate per-turn overhead in a row, excluding the role and text.
_TURN_BYTES = 32
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker or ``reserved`` string. This is lossless and prevents marker injection.
    """

    opening: str = "[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or _ESCAPE_CHAR in control
                or first_chars & set(control[1:])
            ):
                raise InputError(
                    f"the control string {control!r} cannot be escaped safely"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped inside a turn."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        text = F.replace(text, F.lit(_ESCAPE_CHAR), F.lit(2 * _ESCAPE_CHAR))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + _ESCAPE_CHAR + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(turn_text: Column) -> Column:
            body = F.substr(turn_text, F.lit(len(self.opening) + 1))
            fields = F.split(body, re.escape(self.separator), 2)
            return let(
                fields,
                lambda pair: make_turn(self.unescape(pair[0]), self.unescape(pair[1])),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss spans."""
        parts = F.transform(
            spans, lambda span: F.substring(formatted, span.start + 1, span.length)
        )
        return self.unescape(F.array_join(parts, ""))


def group_turns(df: DataFrame, turns_per_part: int = 16) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversation parts.

    Each part has a ``conv_id``, a ``part`` sort key giving its order in the conversation, and at
    most ``turns_per_part`` ``turns``. ``is_whole`` is true if it is known to be the only part.
    Grouping by ranges of turn numbers distributes a long conversation across tasks.
    Null roles and texts become empty, and null turn numbers sort last. Rows with duplicate turn
    numbers are all kept, ordered by role and text. Rows with a null ``conv_id`` form one
    conversation.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias(
        "number"
    )
    numbered = df.select(
        "conv_id", turn_number, make_turn(F.col("role"), F.col("text")).alias("said")
    )
    numbered = numbered.withColumn("block", F.expr(f"number DIV {turns_per_part:d}"))
    block_keys = ["conv_id", "block"]

    # Duplicate turn numbers make block size unbounded, so split blocks with a sort, which can spill.
    row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("number", "said")
    )
    sliced = numbered.withColumn("slice", F.ceil(row_number / turns_per_part))
    sorted_turns = F.sort_array(F.collect_list(F.struct("number", "said"))).said
    parts = sliced.groupBy(*block_keys, "slice").agg(sorted_turns.alias("turns"))

    # Joining on the block keys reuses the partitioning, so the text is not shuffled again.
    is_single_part = (F.min("block") == F.max("block")) & (
        F.count("*") <= turns_per_part
    )
    stats = numbered.groupBy("conv_id").agg(
        F.min("block").alias("block"), is_single_part.alias("fits")
    )
    return parts.join(stats, block_keys, "left").select(
        "conv_id",
        F.struct("block", "slice").alias("part"),
        "turns",
        F.col("fits").eqNullSafe(True).alias("is_whole"),
    )


def with_formatted(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Render the ``turns`` column, adding ``formatted`` and ``loss_spans`` columns.

    Each text of a trained role gets a span with a 0-based ``start`` and a ``length`` in code
    points. An empty ``turns`` array yields empty text and no spans; a null one yields nulls.
    """
    markers_length = len(template.opening) + len(template.separator)

    def format_turn(turn: Column) -> Column:
        opening, separator, closing = map(F.lit, template.controls[:3])
        return F.concat(opening, turn.role, separator, turn.text, closing)

    def make_state(end: Column, spans: Column) -> Column:
        return F.struct(end, spans).cast(f"struct<end: int, spans: {_SPANS_TYPE}>")

    def accumulate_spans(state: Column, turn: Column) -> Column:
        start = state.end + markers_length + F.length(turn.role)
        length = F.length(turn.text)
        with_span = F.concat(
            state.spans, F.array(F.struct(start, length)).cast(_SPANS_TYPE)
        )
        spans = F.when(turn.role.isin(*template.trained_roles), with_span).otherwise(
            state.spans
        )
        return make_state(start + length + len(template.closing), spans)

    def render(turns: Column) -> Column:
        spans = F.aggregate(
            turns, make_state(F.lit(0), F.array()), accumulate_spans
        ).spans
        text = F.array_join(F.transform(turns, format_turn), "")
        return F.struct(text.alias("formatted"), spans.alias("loss_spans"))

    escaped = F.transform(
        "turns",
        lambda turn: make_turn(template.escape(turn.role), template.escape(turn.text)),
    )
    return df.drop("formatted", "loss_spans").select(
        "*", F.inline(F.array(let(escaped, render)))
    )


def find_oversized_conversations(df: DataFrame) -> DataFrame:
    """Given one row per turn, return the ``conv_id`` of each conversation too large for one row."""
    return _find_oversized(
        df, F.octet_length(F.concat_ws("", "role", "text")) + _TURN_BYTES
    )


def audit_conversations(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    oversized: DataFrame | None = None,
) -> DataFrame:
    """Compute counts and SHA-256 digests per ``conv_id`` from ``formatted`` and ``loss_spans`` only.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline, and
    ``loss_sha256`` covers the text in the loss spans. Parts marked ``is_whole`` are hashed
    map-side, so only the text of other parts is shuffled. For a conversation too large for one
    row, the parts are sorted, which can spill, and hashed incrementally. Finding those
    conversations recomputes ``parts`` unless the result of ``find_oversized_conversations`` is
    passed as ``oversized``.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        template.read_turns(formatted),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    masked = template.masked_text(formatted, F.col("loss_spans"))
    parsed = parts.withColumn(
        "read", F.struct("part", lines.alias("lines"), masked.alias("masked"))
    )
    if oversized is None:
        oversized = _find_oversized(parts, F.octet_length(formatted))
    if oversized.isEmpty():
        return _audit_in_rows(parsed)
    ids = F.broadcast(oversized.select(F.col("conv_id").alias("oversized_id")))
    join_cond = parsed["conv_id"].eqNullSafe(ids["oversized_id"])
    audits = _audit_in_rows(parsed.join(ids, join_cond, "left_anti"))
    return audits.union(
        _audit_incrementally(parsed.join(ids, join_cond, "left_semi"), audits.schema)
    )


def _find_oversized(df: DataFrame, size: Column) -> DataFrame:
    sizes = df.groupBy("conv_id").agg(F.sum(size).alias("size"))
    return materialize(sizes.filter(F.col("size") > MAX_ROW_BYTES).select("conv_id"))


def _audit_incrementally(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Audit conversations with ``hashlib``, since Spark's SHA-256 cannot hash incrementally."""

    def audit_partition(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            all_parsed = True
            for _, count, lines, masked, masked_chars, chars in parts:
                all_parsed &= lines is not None
                turns_hash.update(lines or b"")
                loss_hash.update(masked or b"")
                n_turns += count or 0
                loss_chars += masked_chars or 0
                formatted_chars += chars or 0
            turn_stats = (
                (n_turns, turns_hash.hexdigest()) if all_parsed else (None, None)
            )
            audit = (
                conv_id,
                *turn_stats,
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield [[value] for value in audit]

    with_lengths = parsed.select(
        "conv_id", "read", F.length("formatted").alias("chars")
    )
    sorted_parts = with_lengths.repartition("conv_id").sortWithinPartitions(
        "conv_id", "read"
    )
    flattened = sorted_parts.select(
        "conv_id",
        F.size("read.lines").alias("count"),
        F.array_join("read.lines", "").cast("binary").alias("lines"),
        F.col("read.masked").cast("binary").alias("masked"),
        F.length("read.masked").alias("masked_chars"),
        "chars",
    )
    return map_partitions(flattened, audit_partition, schema)


def _audit_in_rows(parsed: DataFrame) -> DataFrame:
    has_whole_flag = ("is_whole", "boolean") in parsed.dtypes
    is_whole = F.col("is_whole").eqNullSafe(True) if has_whole_flag else F.lit(False)
    single_part = F.max(F.when(is_whole, _compute_digests(F.array("read"))))
    multi_part = let(
        F.sort_array(F.collect_list(F.when(~is_whole, F.col("read")))), _compute_digests
    )
    audits = parsed.groupBy("conv_id").agg(
        F.coalesce(single_part, multi_part).alias("digests"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return audits.select("conv_id", "digests.*", "formatted_chars")


def _compute_digests(parsed_parts: Column) -> Column:
    lines = F.flatten(parsed_parts.lines)
    masked = F.array_join(parsed_parts.masked, "")
    return F.struct(
        F.size(lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(masked).cast("long").alias("loss_chars"),
        F.sha2(masked, 256).alias("loss_sha256"),
    )
