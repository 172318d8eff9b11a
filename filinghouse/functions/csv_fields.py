"""Strict CSV field splitting and type conversion.

Spark's CSV reader repairs malformed quotes, parses numbers and dates leniently, and drops
different rows depending on the columns selected. Loads need deterministic validation and a
reason for each rejected line, so lines are read as text and parsed here.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Supported values when the separator is passed as a column, most likely first.
SEPARATORS = (",", ";", "\t", "|")

_SEPARATOR = r"\Q<separator>\E"

# A field either has no leading quote or is a sequence of quoted segments, which covers quotes
# escaped by doubling. Matching time is linear in the line length.
ANY_FIELD = rf'(?:[^"{_SEPARATOR}][^{_SEPARATOR}]*|(?:"[^"]*")*+)'

# Fast-path patterns: an empty field, or a number with too few digits to overflow.
SHORT_INTEGER = r'(?:-?[0-9]{1,9}|"(?:-?[0-9]{1,9})?"|)'
SHORT_AMOUNT = r'(?:-?[0-9]{1,18}(?:\.[0-9]++)?|"(?:-?[0-9]{1,18}(?:\.[0-9]++)?)?"|)'

# (month, day) patterns that are valid in every year.
_VALID_MONTH_DAY_PATTERNS = (
    ("(?:0[1-9]|1[0-2])", "(?:0[1-9]|1[0-9]|2[0-8])"),
    ("(?:0[13-9]|1[0-2])", "(?:29|30)"),
    ("(?:0[13578]|1[02])", "31"),
)

# Lines never contain a newline, so it is safe to append as a sentinel field.
_END_MARKER = "\n"

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_AMOUNT = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def matches_field_patterns(
    line: Column, separator: Column | str, patterns: Sequence[str]
) -> Column:
    """Check whether the whole line matches the field patterns. Much cheaper than splitting it."""
    return F.regexp_like(
        line, _build_pattern(rf"\A{_SEPARATOR.join(patterns)}\z", separator)
    )


def build_valid_date_pattern(formats: Sequence[Column | str]) -> str:
    """Build a regex for an empty field or a valid date in a literal format, except 29 February."""
    date_patterns = [
        fmt.replace(".", r"\.")
        .replace("yyyy", "[1-9][0-9]{3}")
        .replace("MM", m)
        .replace("dd", d)
        for fmt in formats
        if isinstance(fmt, str)
        for m, d in _VALID_MONTH_DAY_PATTERNS
    ]
    alternatives = "|".join([*date_patterns, ""])
    return f'(?:{alternatives}|"(?:{alternatives})")'


def split_raw_fields(line: Column, separator: Column | str) -> Column:
    """Split a line, preserving quotes, up to the first malformed field or a final end marker."""
    sep_col = F.lit(separator)
    field_pattern = _build_pattern(rf"\G({ANY_FIELD}){_SEPARATOR}", separator)
    return F.regexp_extract_all(
        F.concat(line, sep_col, F.lit(_END_MARKER), sep_col), field_pattern, 1
    )


def is_well_formed(fields: Column, field_count: int) -> Column:
    """Check whether ``split_raw_fields`` found valid quoting and exactly ``field_count`` fields."""
    return F.get(fields, field_count).eqNullSafe(_END_MARKER)


def unquote(field: Column) -> Column:
    """Unquote a raw field without trimming it. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER), text).try_cast("int")


def parse_euros(text: Column, round_half_up: bool = False) -> Column:
    """Parse a plain decimal amount as 64-bit whole euros; null if invalid or out of range.

    Cents are truncated toward zero. With ``round_half_up``, 50 cents or more round away from zero.
    """
    euros = F.when(text.rlike(_AMOUNT), F.substring_index(text, ".", 1)).try_cast(
        "long"
    )
    if not round_half_up:
        return euros
    carry = F.when(~text.rlike(r"\.[5-9]"), 0).when(text.contains("-"), -1).otherwise(1)
    return F.try_add(euros, carry)


def parse_date(text: Column, formats: Sequence[Column | str]) -> Column:
    """Parse a valid date that fully matches one of the formats; return null otherwise."""
    trimmed = F.trim(text)
    return F.coalesce(
        *(
            _parse_date_with_format(trimmed, F.lit(date_format))
            for date_format in formats
        )
    )


def _parse_date_with_format(text: Column, date_format: Column) -> Column:
    # The regex pre-check rejects year 0 and signed years, and avoids a date parser exception for
    # every value in a different format.
    digit_pattern = F.regexp_replace(date_format, "[yMd]", "[0-9]")
    matches_format = F.regexp_like(
        text, F.concat(F.lit(r"\A(?!.*\b0000\b)"), digit_pattern, F.lit(r"\z"))
    )
    return F.when(matches_format, F.call_function("try_to_date", text, date_format))


def _build_pattern(template: str, separator: Column | str) -> Column:
    if isinstance(separator, str):
        return F.lit(template.replace("<separator>", separator))
    return F.coalesce(
        *(F.when(separator == sep, _build_pattern(template, sep)) for sep in SEPARATORS)
    )
