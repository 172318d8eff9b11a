"""Synthetic texts and edge-case rows that every operator must handle."""

import random
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import df_from_tuples

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ka lo mi tu re sa on ve di pu ho ne".split()


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "  TWO\twords ",
    "ÄÖ İß no\xa0break\u2003em \x85 \x00 \x1c 😀 日本語 e\u0301 ▁mark <s> </s> <|endoftext|> a\\b",
    "same line\n\nsame line\n \n \nsame line\r\n#*$%&|<> 1 2 3",
    "x" * 40 + "a " + "x" * 40 + "b " + "th" * 3000 + " " * 700 + "end",
    "again " * 30,
    prose(1, 25_000),
    prose(2),
    prose(2),
]


def table(spark, schema, rows):
    return df_from_tuples(spark, StructType.fromDDL(schema), *rows)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame of ``doc_id`` and ``text`` with ``num_partitions`` partitions."""
    return table(spark, "doc_id long, text string", rows).repartition(num_partitions)


def add_conflicting_columns(df, *names):
    """Add literal columns with the given names, plus one whose name requires quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("extra")))


def read_pandas(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def tokenize_lowercase(text):
    return WORD_PATTERN.findall((text or "").encode().lower().decode())
