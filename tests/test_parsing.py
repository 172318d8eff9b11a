"""Tests for file name and CSV parsing. Malformed lines are synthetic and intentionally corrupted."""

import random
import re
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import pytest

from filinghouse.functions.csv_fields import build_valid_date_pattern
from filinghouse.ingest.parsing import classify_files, delivered_rows, refused_lines
from filinghouse.schemas import TEXT, schema_of
from filinghouse.sources.feeds import FINANCIAL, GENERAL, TAX
from tests.support import (
    make_csv_line,
    df_from_dicts,
    sort_rows,
    make_lines_df,
    collect_sorted,
)

FINANCIAL_FILE = "report_financial_data/4.2023_a.csv"
REPORTS_FILE = "report_general_data/a.csv"
TAX_FILE = "tax_data/2023_i_kvartal.csv"


def test_derives_feed_status_and_period_from_file_name(spark):
    expected = {
        "report_general_data/any name.csv": (GENERAL.name, "ready", None, None),
        "report_financial_data/4.2024_until_31102024.csv": (
            FINANCIAL.name,
            "ready",
            2024,
            None,
        ),
        "report_financial_data/a/b/2021_.csv": (FINANCIAL.name, "ready", 2021, None),
        "report_financial_data/4.2024.csv": (FINANCIAL.name, "misnamed", None, None),
        "report_financial_data/0999_a.csv": (FINANCIAL.name, "misnamed", None, None),
        "report_financial_data/2021_a/b.csv": (FINANCIAL.name, "misnamed", None, None),
        "tax_data/tasutud_maksud_2023_iii_kvartal.csv": (TAX.name, "ready", 2023, 3),
        "tax_data/2020_IV_kvartal.csv": (TAX.name, "ready", 2020, 4),
        "tax_data/2023_v_kvartal.csv": (TAX.name, "misnamed", None, None),
        "tax_data/2023_i_x_kvartal.csv": (TAX.name, "misnamed", None, None),
        "tax_data/2023_i_kvartal.CSV": (None, "ignored", None, None),
        "tax_data_old/2023_i_kvartal.csv": (None, "ignored", None, None),
        "inbox/tax_data/2023_i_kvartal.csv": (None, "ignored", None, None),
    }
    files_df = df_from_dicts(
        spark, schema_of(object_key=TEXT), [{"object_key": key} for key in expected]
    )
    assert {
        key: tuple(metadata) for key, *metadata in classify_files(files_df).collect()
    } == expected


def test_column_pruning_does_not_affect_row_validation(spark):
    lines = [
        "header",
        "r1,B,Varad,Assets,100",
        'r2,B,"Raha, ""kassa""",Cash,5',
        "r3,B,Omakapital,Equity,",
        "r4,I,Müügitulu,Revenue,abc",
        "r5,I,Tulu",
        "r6,I,Tulu,Revenue,1,extra",
        "   ",
        "r7,I,Kasum,TotalProfitLoss,-12.90",
        'r8, B ,"",say "hi",3000000000',
    ]
    parsed_df = delivered_rows(make_lines_df(spark, {FINANCIAL_FILE: lines}), FINANCIAL)

    assert parsed_df.count() == 5
    assert collect_sorted(parsed_df, "report_id") == [
        ("r1",),
        ("r2",),
        ("r3",),
        ("r7",),
        ("r8",),
    ]
    assert collect_sorted(parsed_df) == [
        ("r1", "B", "Varad", "Assets", 100, 2023, FINANCIAL_FILE),
        ("r2", "B", 'Raha, "kassa"', "Cash", 5, 2023, FINANCIAL_FILE),
        ("r3", "B", "Omakapital", "Equity", None, 2023, FINANCIAL_FILE),
        ("r7", "I", "Kasum", "TotalProfitLoss", -12, 2023, FINANCIAL_FILE),
        ("r8", " B ", None, 'say "hi"', 3_000_000_000, 2023, FINANCIAL_FILE),
    ]


@pytest.mark.parametrize(
    ("nearest_euro", "expected"), [(False, [-12, 0, 7, 12]), (True, [-13, -1, 7, 13])]
)
def test_amounts_are_truncated_or_rounded_to_whole_euros(spark, nearest_euro, expected):
    lines = [
        "header",
        *(f"r,,,,{amount}" for amount in ["-12.90", "-0.5", " +7.49 ", "12.50"]),
    ]
    feed = replace(FINANCIAL, nearest_euro=nearest_euro)
    parsed_df = delivered_rows(make_lines_df(spark, {FINANCIAL_FILE: lines}), feed)
    assert collect_sorted(parsed_df, "element_value") == list(zip(expected))


def test_dates_must_be_valid_and_strictly_formatted(spark):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        " 31.12.2023 ": date(2023, 12, 31),
        "": None,
    }
    invalid_dates = [
        "2023-02-29",
        "2023-1-5",
        "1.1.2023",
        "2023-01-01T00",
        "2023/01/01",
        "0000-01-01",
        " ",
    ]
    lines = [
        make_csv_line(GENERAL, report_id=f"[{text}]", period_end=text)
        for text in [*valid_dates, *invalid_dates]
    ]
    lines_df = make_lines_df(spark, {REPORTS_FILE: ["header", *lines]})

    assert collect_sorted(
        delivered_rows(lines_df, GENERAL), "report_id", "period_end"
    ) == sort_rows((f"[{text}]", day) for text, day in valid_dates.items())
    assert collect_sorted(refused_lines(lines_df, GENERAL), "bad_column") == [
        ("period_end",)
    ] * len(invalid_dates)


def test_rejected_line_reports_first_invalid_column(spark):
    header = ";".join(field.name for field in TAX.csv_fields)
    lines = [
        header,
        make_csv_line(TAX, county="Harju", revenue="much"),
        make_csv_line(TAX, revenue="1e3", employees="2.5"),
        make_csv_line(TAX, employees=2**31),
        make_csv_line(TAX, entity_name='"open', county="Harju"),
        header,
    ]
    rejected_df = refused_lines(make_lines_df(spark, {TAX_FILE: lines}), TAX)
    assert collect_sorted(rejected_df, "line_no", "reason", "bad_column") == [
        (2, "value", "county"),
        (3, "value", "revenue"),
        (4, "value", "employees"),
        (5, "shape", None),
        (6, "value", "county"),
    ]


def test_very_long_fields_are_not_truncated(spark):
    text = 'a,"' * 200_000
    quoted = '"' + text.replace('"', '""') + '"'
    lines_df = make_lines_df(
        spark, {FINANCIAL_FILE: ["header", f"r,,{quoted},,1", f"r,,{quoted[:-1]},,1"]}
    )
    assert collect_sorted(delivered_rows(lines_df, FINANCIAL), "element_est") == [
        (text,)
    ]
    assert collect_sorted(refused_lines(lines_df, FINANCIAL), "line_no", "reason") == [
        (3, "shape")
    ]


def test_fast_path_date_pattern_matches_all_valid_dates_except_leap_day():
    pattern = re.compile(build_valid_date_pattern(GENERAL.dialect.date_formats))
    valid_month_days = {
        (date(2023, 1, 1) + timedelta(n)).timetuple()[1:3] for n in range(365)
    }
    for month, day in product(range(14), range(33)):
        for text in (f"2024-{month:02}-{day:02}", f'"{day:02}.{month:02}.2024"'):
            assert bool(pattern.fullmatch(text)) == ((month, day) in valid_month_days)


def test_parser_matches_reference_implementation_on_random_lines(spark):
    rng = random.Random(7)
    tokens = [
        '"',
        '""',
        '"a"',
        '"a,b"',
        ",",
        " ",
        "a",
        "õ",
        "\\",
        "\0",
        "\x85",
        "",
        "",
        "",
        "",
    ]
    amounts = [
        "",
        '""',
        "1",
        '"-2.5"',
        " 3 ",
        "+4",
        "5.",
        "-",
        "9" * 18,
        "9" * 19,
        str(-(2**63)),
    ]
    lines = [
        ",".join(
            [
                *("".join(rng.choices(tokens, k=2)) for _ in range(4)),
                rng.choice(amounts),
            ]
        )
        for _ in range(5000)
    ]
    expected_valid, expected_rejected = [], []
    for line_no, line in enumerate(lines, 2):
        fields = _parse_fields(line)
        if fields is None or len(fields) != 5:
            expected_rejected.append((line_no, "shape"))
        elif fields[4] is not None and _parse_amount(fields[4]) is None:
            expected_rejected.append((line_no, "value"))
        else:
            expected_valid.append((*fields[:4], fields[4] and _parse_amount(fields[4])))
    assert min(len(expected_valid), len(expected_rejected)) > 200

    lines_df = make_lines_df(spark, {FINANCIAL_FILE: ["header", *lines]})
    parsed_df = delivered_rows(lines_df, FINANCIAL).drop("year", "source_file")
    assert collect_sorted(parsed_df) == sort_rows(expected_valid)
    assert (
        collect_sorted(refused_lines(lines_df, FINANCIAL), "line_no", "reason")
        == expected_rejected
    )


def _parse_fields(line):
    """Parse a comma-separated line into fields, or return None if its quoting is malformed."""
    fields, text, state = [], "", "start"
    for char in line + ",":
        if state != "quoted" and char == ",":
            fields.append(text or None)
            text, state = "", "start"
        elif state == "closed":
            if char != '"':
                return None
            text, state = text + '"', "quoted"
        elif char == '"' and state != "plain":
            state = "quoted" if state == "start" else "closed"
        else:
            text = text + char
            state = "plain" if state == "start" else state
    return fields if state == "start" else None


def _parse_amount(text):
    if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        return None
    euros = int(text.partition(".")[0])
    return euros if -(2**63) <= euros < 2**63 else None
