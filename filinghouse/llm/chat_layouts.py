"""Turning chat records of many layouts into turns, with built-in expressions alone.

A record is JSON text. The hash of its nested field paths is its fingerprint, and selects the
``Layout`` that says where its roles and texts lie.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.llm.expressions import let
from filinghouse.steps import InputError

TURNS_TYPE = "array<struct<role: string, text: string>>"

# The parts of a type such as OBJECT<a: ARRAY<OBJECT<b: STRING>>, `c d`: DECIMAL(2,1)>.
_FIELD_NAME_PATTERN = r"(`(?:[^`]|``)*+`|\w+): "
_SCHEMA_TOKEN_PATTERN = rf"(?:{_FIELD_NAME_PATTERN})?\w+(?:<|\(\d+,\d+\))?|>"


def make_turn(role: Column, text: Column) -> Column:
    """One canonical turn. A null role or text is empty."""
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


@dataclass(frozen=True)
class SingleTurnSpec:
    """One turn of a fixed role. Its text is the field ``path``, then any ``extra`` fields.

    Empty fields are skipped and the others parted by a blank line. An ``optional`` turn may lack
    its field, and is left out if it has no text.
    """

    role: str
    path: str
    extra: tuple[str, ...] = ()
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Each path that is read, and whether a record must have it."""
        return {self.path: not self.optional} | dict.fromkeys(self.extra, False)

    def turns(self, record: Column) -> Column:
        """The turns of a parsed record."""
        fields = (
            F.try_variant_get(record, f"$.{path}", "string") for path in self.paths()
        )
        text = F.array_join(F.array_remove(F.array(*fields), ""), "\n\n")
        said = F.array(make_turn(F.lit(self.role), text))
        return F.filter(said, lambda one: one.text != "") if self.optional else said


@dataclass(frozen=True)
class TurnListSpec:
    """A turn for each item of the array ``path``. ``renamed`` maps its roles to canonical ones.

    A ``text`` that is itself an array gives its ``part`` fields, joined. ``in_parts`` says that
    every item has that form, which gives a record other paths.
    """

    path: str
    role: str
    text: str
    part: str = "text"
    in_parts: bool = False
    renamed: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Each path that is read, and whether a record must have it."""
        text = f"{self.text}[].{self.part}" if self.in_parts else self.text
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{text}": True}

    def turns(self, record: Column) -> Column:
        """The turns of a parsed record."""
        items = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.transform(
            items, lambda item: make_turn(self._role_of(item), self._text_of(item))
        )

    def _role_of(self, item: Column) -> Column:
        role = F.try_variant_get(item, f"$.{self.role}", "string")
        names = F.create_map(*map(F.lit, chain(*self.renamed.items()))).cast(
            "map<string, string>"
        )
        return F.coalesce(names[role], role)

    def _text_of(self, item: Column) -> Column:
        plain = F.try_variant_get(item, f"$.{self.text}", "string")
        parts = F.try_variant_get(
            item, f"$.{self.text}", f"array<struct<`{self.part}`: string>>"
        )
        return F.coalesce(F.array_join(parts[self.part], ""), plain)


@dataclass(frozen=True)
class Layout:
    """Where the turns of one kind of record lie, in order."""

    name: str
    sources: tuple[SingleTurnSpec | TurnListSpec, ...]

    def path_sets(self) -> Iterator[frozenset[str]]:
        """Every set of paths that a record of this layout may have."""
        paths = {
            path: needed
            for part in self.sources
            for path, needed in part.paths().items()
        }
        optional = [path for path, needed in paths.items() if not needed]
        for count in range(len(optional) + 1):
            for absent in combinations(optional, count):
                yield frozenset(paths).difference(absent)


_SYSTEM_TURN = SingleTurnSpec("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, TurnListSpec("messages", "role", "content"))),
    Layout(
        "message_parts",
        (_SYSTEM_TURN, TurnListSpec("messages", "role", "content", in_parts=True)),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            TurnListSpec("conversations", "from", "value", renamed=_ROLE_ALIASES),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            SingleTurnSpec("user", "instruction", extra=("input",)),
            SingleTurnSpec("assistant", "output"),
        ),
    ),
    Layout(
        "instruction_with_context",
        (
            SingleTurnSpec("user", "instruction", extra=("context",)),
            SingleTurnSpec("assistant", "response"),
        ),
    ),
    Layout(
        "completion",
        (
            _SYSTEM_TURN,
            SingleTurnSpec("user", "prompt"),
            SingleTurnSpec("assistant", "completion"),
        ),
    ),
    Layout(
        "response",
        (
            _SYSTEM_TURN,
            SingleTurnSpec("user", "prompt"),
            SingleTurnSpec("assistant", "response"),
        ),
    ),
    Layout(
        "question",
        (
            SingleTurnSpec("user", "question", extra=("context",)),
            SingleTurnSpec("assistant", "answer"),
        ),
    ),
)


def extract_field_paths(record: Column) -> Column:
    """The sorted paths to the values of a variant, at any depth, such as ``messages[].role``."""

    def step(state: Column, token: Column) -> Column:
        name = F.regexp_extract(token, f"^{_FIELD_NAME_PATTERN}", 1)
        suffix = F.when(name == "", "[]").otherwise(F.concat(F.lit("."), name))
        path = F.concat(state.open[0], suffix)
        return (
            F.when(
                token == ">",
                walk(F.slice(state.open, 2, F.size(state.open)), state.found),
            )
            .when(
                token.endswith("<"),
                walk(F.concat(F.array(path), state.open), state.found),
            )
            .otherwise(walk(state.open, F.concat(state.found, F.array(path))))
        )

    def walk(still_open: Column, found: Column) -> Column:
        return F.struct(still_open, found).cast(
            "struct<open: array<string>, found: array<string>>"
        )

    tokens = F.regexp_extract_all(
        F.schema_of_variant(record), F.lit(_SCHEMA_TOKEN_PATTERN), 0
    )
    found = F.aggregate(tokens, walk(F.array(F.lit("")), F.array()), step).found
    return F.sort_array(
        F.transform(found, lambda path: F.regexp_replace(path, r"^\[\]\.?", ""))
    )


def with_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each record's ``fingerprint``, the name of its ``layout`` and its canonical ``turns``.

    Only paths that some layout reads enter the fingerprint, so ids and other notes do no harm.
    A record that is null, is not JSON or fits no layout stays, with a null layout and null turns.
    Each row is converted alone, without a shuffle.
    """
    named: dict[frozenset[str], str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            if named.setdefault(paths, layout.name) != layout.name:
                raise InputError(
                    f"the layouts {named[paths]} and {layout.name} look the same"
                )
    known = _path_array(frozenset().union(*named))
    entries = (
        (F.xxhash64(_path_array(paths)), F.lit(name)) for paths, name in named.items()
    )
    layout_of = F.create_map(*chain(*entries))

    def convert(record: Column, fingerprint: Column) -> Column:
        name = layout_of[fingerprint]
        mapped = (
            F.when(
                name == layout.name,
                F.concat(*(part.turns(record) for part in layout.sources)),
            )
            for layout in layouts
        )
        turns = F.coalesce(*mapped).cast(TURNS_TYPE).alias("turns")
        return F.struct(fingerprint.alias("fingerprint"), name.alias("layout"), turns)

    def fingerprinted(record: Column) -> Column:
        paths = F.array_intersect(extract_field_paths(record), known)
        return let(F.xxhash64(paths), lambda fingerprint: convert(record, fingerprint))

    converted = let(F.try_parse_json(F.col(column)), fingerprinted)
    return records.drop("fingerprint", "layout", "turns").select(
        "*", F.inline(F.array(converted))
    )


def count_unmapped_layouts(
    records: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count the records that fit no layout by their ``paths``, to show which layout to add."""
    unmapped = with_turns(records.select(column), column, layouts).filter(
        "layout IS NULL"
    )
    return unmapped.groupBy(
        extract_field_paths(F.try_parse_json(column)).alias("paths")
    ).count()


def _path_array(paths: frozenset[str]) -> Column:
    return F.split(F.lit("\n".join(sorted(paths))), "\n")
