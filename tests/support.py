"""Helpers for building small test inputs and comparing results regardless of row order."""

import itertools
import os
import time
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from filinghouse import schemas
from filinghouse.statements import statement

TABLES = {
    "report_general_data": schemas.REPORT_GENERAL_DATA,
    "report_financial_data": schemas.REPORT_FINANCIAL_DATA,
    "tax_data": schemas.TAX_DATA,
    "feed_lines": schemas.FEED_LINES,
    "landing_lines": schemas.LANDING_LINES,
    "audit_thresholds": schemas.AUDIT_THRESHOLDS,
    "price_index": schemas.PRICE_INDEX,
    "term_glossary": schemas.TERM_GLOSSARY,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def write_dataset(folder, **tables):
    """Write Parquet tables from lists of dicts. Omitted columns are null; omitted tables are empty."""
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, Path(folder) / f"{name}.parquet")
    return str(folder)


def write_files(folder, files):
    """Write ``{relative path: [line, ...] or bytes}`` as files, and return the folder."""
    for key, content in files.items():
        path = Path(folder) / key
        path.parent.mkdir(parents=True, exist_ok=True)
        is_raw = isinstance(content, bytes)
        path.write_bytes(
            content if is_raw else "".join(f"{line}\n" for line in content).encode()
        )
    return str(folder)


def backdate(paths, days=400):
    """Backdate modification times to simulate files moved in from another location."""
    timestamp = time.time() - days * 86_400
    for path in paths:
        os.utime(path, (timestamp, timestamp))


def make_csv_line(feed, **values):
    """Build a CSV line for the feed with the given values unescaped and other fields empty."""
    return feed.dialect.separator.join(
        str(values.get(f.name, "")) for f in feed.csv_fields
    )


def make_csv_file(feed, columns, *rows, **constants):
    """Build a feed's CSV lines, including a header, from ``make_records`` arguments."""
    return [
        "header",
        *(
            make_csv_line(feed, **row)
            for row in make_records(columns, *rows, **constants)
        ),
    ]


def make_records(columns, *rows, **constants):
    """Convert tuples to dicts keyed by space-separated ``columns``, adding ``constants`` to each."""
    return [dict(zip(columns.split(), row, strict=True), **constants) for row in rows]


def df_from_dicts(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def df_from_tuples(spark, schema, *rows):
    """Create a DataFrame from tuples."""
    return df_from_dicts(
        spark, schema, (dict(zip(schema.names, row, strict=True)) for row in rows)
    )


def make_line_records(files):
    """Build ``feed_lines`` records from ``{object_key: [line, ...]}``."""
    return [
        {"object_key": key, "line_no": line_no, "line_text": text}
        for key, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_lines_df(spark, files):
    return df_from_dicts(spark, schemas.FEED_LINES, make_line_records(files))


def fail_on_call(monkeypatch, target, name, calls):
    """Patch a function to raise ``OSError`` on the given calls (1-based), simulating node failure."""
    original = getattr(target, name)
    counter = itertools.count(1)

    def flaky_wrapper(*args, **kwargs):
        if next(counter) in calls:
            raise OSError(f"{name} was cut off")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, flaky_wrapper)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def sort_rows(rows):
    """Return rows as sorted tuples, nulls first, ignoring floating-point noise when ordering."""

    def sort_key(row):
        return [(v is not None, f"{v:.6g}" if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert (
            list(actual_row) == approx_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_statement(df, name, data_dir, ignored_columns=()):
    """Assert that the columns, types and rows of ``df`` match the named SQL statement on DuckDB."""
    connection = connect_duckdb(data_dir)
    expected, df = connection.sql(statement(name)), (
        df.drop(*ignored_columns) if ignored_columns else df
    )
    expected = expected.select(
        *(f'"{c}"' for c in expected.columns if c not in ignored_columns)
    )
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True)), df.dtypes
    assert_same_rows(df.collect(), expected.fetchall())


def assert_contiguous_ids(df, column, start=1):
    ids = sorted(row[0] for row in df.select(column).collect())
    assert ids == list(range(start, start + len(ids)))


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
