"""Helpers for deriving file metadata from object keys."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roman numerals for quarters 1 to 4, as used in the tax board's file names.
QUARTER_NUMERALS = ["i", "ii", "iii", "iv"]


def base_name(key: Column) -> Column:
    """Return the last path segment of the key."""
    return F.substring_index(key, "/", -1)


def top_folder(key: Column) -> Column:
    """Return the first path segment of the key."""
    return F.substring_index(key, "/", 1)


def parse_quarter_numeral(numeral: Column) -> Column:
    """Parse a case-insensitive Roman numeral as a quarter from 1 to 4; return null otherwise."""
    position = F.array_position(
        F.lit(QUARTER_NUMERALS), F.translate(numeral, "IV", "iv")
    )
    return F.nullif(position, F.lit(0)).cast("int")


def file_id(key: Column) -> Column:
    """Hash the key into an ID that is always safe to use as a directory name."""
    return F.sha2(key, 224)


def compute_file_id(key: str) -> str:
    """Compute the ``file_id`` of a single key in Python."""
    return hashlib.sha224(key.encode()).hexdigest()
