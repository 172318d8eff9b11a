"""Generate small random tables with a high proportion of edge cases.

All data is synthetic, and much of the CSV text is deliberately malformed.
"""

import random
from datetime import date, timedelta

from filinghouse.schemas import MEASURE_LABELS
from filinghouse.sources.feeds import FINANCIAL, GENERAL, TAX
from tests.support import make_line_records

REG_CODES = [None, "", "007", "7", " 7", "a", "A", "õ"]
REG_CODES += ["\N{GOTHIC LETTER AHSA}", "\N{KATAKANA LETTER A}"]
REG_CODES += [f"c{number}" for number in range(14)]
REPORT_IDS = [None, "", "01", "1 "] + [str(number) for number in range(150)]
AUDITED_VALUES = (
    ["Jah"] * 6
    + ["Ei"] * 5
    + [None, "", "jah", "Jah ", " Ei", 'a "b", c', "\\", "null"]
)
TEXT_VALUES = [
    None,
    None,
    "",
    "Audit",
    "audit",
    "Väike",
    " pad ",
    'say "hi"',
    "a,b",
    "a;b",
    "x" * 5000,
]
YEARS = (
    [None, 202, 1999, 2000, 2100, 2101]
    + list(range(2015, 2025)) * 3
    + [2016, 2022, 2023] * 4
)
LABELS = [
    *MEASURE_LABELS.values(),
    None,
    "",
    "revenue",
    "Assets ",
    "NoCurrentAssets",
    "Other",
]
LABELS += ["Revenue", "Assets"] * 5
AMOUNTS = [
    None,
    0,
    1,
    -5,
    99_999,
    100_000,
    1_500_000,
    2_000_000,
    2_000_001,
    -3_000_000,
    2**40,
]

# The delivery replaces the first file of each feed and empties the second.
STAGED_FILES = {
    GENERAL: ["again 1.csv", "emptied.csv", "kept.csv"],
    FINANCIAL: ["4.2023_again.csv", "2021_.csv", "2022_kept.csv"],
    TAX: [
        "2022_II_kvartal.csv",
        "tasutud_maksud_2021_i_kvartal.csv",
        "2020_iv_kvartal.csv",
    ],
}
NEW_FILES = {
    GENERAL: [
        "deep/er/again 1.csv",
        "_ä+b%20:[c]*'.csv",
        ".csv",
        "UPPER.CSV",
        "notes.txt",
    ],
    FINANCIAL: [
        "x/4.2023_again.csv",
        "1000_a.csv",
        "0999_a.csv",
        "4.2024.csv",
        "44.2024_a.csv",
    ],
    TAX: [
        "x/9999_iIi_kvartal.csv",
        "2024_v_kvartal.csv",
        "2024_i_Kvartal.csv",
        "2024__kvartal.csv",
    ],
}
EDGE_CASE_NUMBERS = [
    " 12 ",
    "+7",
    "-0.99",
    "12.",
    ".5",
    "1e3",
    "1 000",
    " ",
    "\t5",
    "٣",
    "0x10",
]
EDGE_CASE_NUMBERS += ["007.50", "2147483647", "2147483648"]
EDGE_CASE_NUMBERS += ["-9223372036854775808.9", "9223372036854775808"]
EDGE_CASE_DATES = [
    "2023-02-29",
    "29.02.2024",
    " 01.01.2020 ",
    "2023-1-5",
    "1.1.2023",
    "2023-01-01T00",
]
EDGE_CASE_DATES += [" ", "0001-01-01", "1582-10-10", "9999-12-31", "0000-01-01"]
EDGE_CASE_DATES += ["2023/01/01", "01-02-2023"]


def generate_messy_tables(seed):
    rng = random.Random(seed)
    row_factories = {
        GENERAL: _random_report_row,
        FINANCIAL: _random_financial_row,
        TAX: _random_tax_row,
    }
    row_counts = {GENERAL: 260, FINANCIAL: 700, TAX: 330}
    tables = {}
    files = {
        "tax_data_old/2024_i_kvartal.csv": ["h", "1;;;;;;;;;"],
        "tax_data.csv": [""],
    }
    for feed, make_row in row_factories.items():
        staged_keys = [f"{feed.name}/{name}" for name in STAGED_FILES[feed]]
        rows = [
            {**make_row(rng), "source_file": rng.choice(staged_keys)}
            for _ in range(row_counts[feed])
        ]
        if feed is TAX:
            for row in rows[::2]:
                if row["source_file"] == staged_keys[0]:
                    row.update(year=2022, quarter=2)
        tables[feed.name] = rows + rng.choices(rows, k=30)

        redelivered_rows = [
            row
            for row in rows
            if row["source_file"] == staged_keys[0] and rng.random() < 0.9
        ]
        files[staged_keys[0]] = _generate_csv_file(
            rng, feed, redelivered_rows + [make_row(rng) for _ in range(5)]
        )
        files[staged_keys[1]] = ["\N{BYTE ORDER MARK}header"]
        for name in NEW_FILES[feed]:
            files[f"{feed.name}/{name}"] = _generate_csv_file(
                rng, feed, [make_row(rng) for _ in range(40)]
            )
    return {
        **tables,
        "feed_lines": rng.sample(lines := make_line_records(files), len(lines)),
        "landing_lines": list(_generate_redeliveries(rng, files)),
        "audit_thresholds": [
            {"scenario": "now", "revenue_limit": 2_000_000, "assets_limit": 1_500_000},
            {"scenario": "", "revenue_limit": 0, "assets_limit": -10},
            {"scenario": "nobody", "revenue_limit": 2**62, "assets_limit": 2**62},
        ],
        "price_index": [
            {"price_year": year, "index_points": points}
            for year, points in [
                (202, 1),
                (2016, 50),
                (2017, 1000),
                (2022, 1001),
                (2023, 2**30),
            ]
        ],
        "term_glossary": [
            {"source_term": source, "english_term": english}
            for source, english in [
                ("Jah", "Ei"),
                ("Ei", "No"),
                ("Audit", "Audit"),
                ("", "Blank"),
            ]
        ],
    }


def _generate_redeliveries(rng, files):
    """Yield raw line records for redelivered files that are empty, truncated or corrected.

    Each non-empty file ends with a line that is not valid UTF-8.
    """
    valid_lines = {GENERAL.name: "," * 17, FINANCIAL.name: ",,,,7", TAX.name: ";" * 9}
    for delivery_no in (2, 5):
        for key in rng.sample(sorted(files), len(files) // 2):
            valid_line = valid_lines.get(key.partition("/")[0], "")
            texts = rng.choice(
                [[], files[key][:9], ["header", *[valid_line] * rng.randrange(8, 60)]]
            )
            lines = [text.encode() + rng.choice([b"\n", b"\r\n"]) for text in texts]
            lines.append(b"\xfc" + valid_line.encode() if lines else b"")
            for line_no, line in enumerate(lines, 1):
                yield dict(
                    object_key=key,
                    delivery_no=delivery_no,
                    line_no=line_no,
                    line_bytes=line,
                )


def _random_report_row(rng):
    year = rng.choice(YEARS)
    base_year = year or 2020
    end = rng.choice(
        [date(base_year, 12, 31)] * 6
        + [date(base_year, 6, 30), date(base_year + 1, 4, 1)]
    )
    start = rng.choice(
        [date(base_year, 1, 1)] * 4
        + [date(base_year - 2, 7, 1), date(base_year, 7, 2), end]
    )
    submission_date = end + timedelta(
        rng.choice([-10, 0, 1, 90, 183, 184, 185, 900, rng.randrange(400)])
    )
    row = {field.name: rng.choice(TEXT_VALUES) for field in GENERAL.csv_fields}
    return row | {
        "report_id": rng.choice(REPORT_IDS),
        "filled_report_id": rng.choice(
            [None, "unknown", rng.choice(REPORT_IDS), rng.choice(REPORT_IDS)]
        ),
        "reg_code": rng.choice(REG_CODES[:-2] + [f"new{rng.randrange(400)}"]),
        "fiscal_year": year,
        "period_start": _maybe_null(rng, start),
        "period_end": _maybe_null(rng, end),
        "submission_date": _maybe_null(rng, submission_date),
        "audited": rng.choice(AUDITED_VALUES),
    }


def _random_financial_row(rng):
    return {
        "report_id": rng.choice(REPORT_IDS[:-20] + ["orphan"]),
        "table_type": rng.choice(TEXT_VALUES),
        "element_est": rng.choice(TEXT_VALUES),
        "element_eng": rng.choice(LABELS),
        "element_value": _random_amount(rng),
        "year": rng.choice([2021, 2022, 2023]),
    }


def _random_tax_row(rng):
    row = {field.name: rng.choice(TEXT_VALUES[:5]) for field in TAX.csv_fields}
    return row | {
        "reg_code": rng.choice(REG_CODES[:12] + REG_CODES[-6:]),
        "entity_type": rng.choice([None, "Äriühing"]),
        "county": rng.choice([None, 0, 1, 2]),
        "state_taxes": _random_amount(rng),
        "employee_taxes": _random_amount(rng),
        "revenue": _random_amount(rng),
        "employees": rng.choice([None, 0, -1, 3, 2**31 - 1]),
        "year": rng.choice([1000, 1999, 2100, 9999] + list(range(2020, 2025)) * 6),
        "quarter": rng.randint(1, 4),
    }


def _random_amount(rng):
    return rng.choice([rng.choice(AMOUNTS), rng.randrange(4_000_000)])


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _generate_csv_file(rng, feed, rows):
    lines = [_generate_csv_line(rng, feed, row) for row in rows]
    header = rng.choice(["\N{BYTE ORDER MARK}a,b;c", "", lines[0]])
    return [header, *lines, "", "   ", "\t", header, lines[-1]]


def _generate_csv_line(rng, feed, row):
    separator = feed.dialect.separator
    fields = {
        field.name: _format_csv_field(rng, row[field.name], separator)
        for field in feed.csv_fields
    }
    if feed is TAX:
        # Revenue is summed, and 64-bit overflow is an error. Tax columns keep their extreme values.
        fields["revenue"] = fields["revenue"].replace("-922337", "-")
    line = separator.join(fields.values())
    offset = rng.randrange(len(line))
    malformed_lines = [
        line[:offset],
        line + separator,
        line[:offset] + '"' + line[offset:],
        line + separator + '"',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _format_csv_field(rng, value, separator):
    if isinstance(value, date):
        dotted_date = f"{value.day:02}.{value.month:02}.{value.year:04}"
        value = rng.choice(
            EDGE_CASE_DATES if rng.random() < 0.1 else [value.isoformat(), dotted_date]
        )
    elif isinstance(value, int) and rng.random() < 0.08:
        value = rng.choice(EDGE_CASE_NUMBERS)
    text = "" if value is None else str(value)
    if separator in text or rng.random() < 0.3:
        return '"' + text.replace('"', '""') + '"'
    return text
