"""Tests for analytics and quality checks with non-default settings on hand-verifiable inputs."""

from datetime import date

import pytest

from filinghouse.analytics import activities, audits, thresholds, timeliness
from filinghouse.functions.audit import AuditLimits
from filinghouse.quality import consistency, deliveries
from filinghouse.schemas import AUDIT_THRESHOLDS, PRICE_INDEX
from filinghouse.sources.feeds import FINANCIAL, GENERAL, TAX
from tests.support import (
    make_csv_file,
    df_from_dicts,
    make_lines_df,
    make_records,
    collect_sorted,
    df_from_tuples,
)


@pytest.fixture
def staged(spark):
    def build_df(feed, columns, *rows, **constants):
        return df_from_dicts(
            spark, feed.schema, make_records(columns, *rows, **constants)
        )

    return build_df


@pytest.fixture
def three_filings(staged):
    """Build same-year filings with revenues of 100, 110 and 111 euros; only the smallest is audited."""
    reports = [("a", "A", "Jah"), ("b", "B", "Ei"), ("c", "C", None)]
    revenues = [("a", 100), ("b", 110), ("c", 111)]
    return (
        staged(GENERAL, "report_id reg_code audited", *reports, fiscal_year=2030),
        staged(FINANCIAL, "report_id element_value", *revenues, element_eng="Revenue"),
    )


def test_audit_trend_change_is_null_after_missing_year(staged):
    rows = [("A", 2030, "Ei"), ("A", 2031, "Ei"), ("A", 2031, "Jah"), ("A", 2033, "Ei")]
    trend = audits.audit_trend(
        staged(GENERAL, "reg_code fiscal_year audited", *rows), 2030, 2040
    )
    assert collect_sorted(trend, "fiscal_year", "audited_change") == [
        (2030, None),
        (2031, 1),
        (2033, None),
    ]


def test_rate_and_mix_effects_sum_to_share_change(staged):
    first_year_rows = [
        ("A", 2001, "Ei"),
        ("B", 2001, "Jah"),
        ("C", 2001, "Ei"),
        ("D", 2001, "Ei"),
    ]
    last_year_rows = [("A", 2009, "Jah"), ("B", 2009, "Jah"), ("C", 2009, "Ei")]
    general = staged(
        GENERAL, "reg_code fiscal_year audited", *first_year_rows, *last_year_rows
    )
    tax = staged(
        TAX, "reg_code emtak_field", ("A", "mills"), ("B", "mills"), ("D", "gone")
    )
    effects = activities.decompose_audit_share_change(
        general, tax, 2001, 2009
    ).collect()
    assert sum(row.rate_effect + row.mix_effect for row in effects) == pytest.approx(
        2 / 3 - 1 / 4
    )
    assert {row.emtak for row in effects if row.rate_effect} == {"mills"}


def test_value_equal_to_limit_does_not_exceed_it(spark, staged, three_filings):
    prices = df_from_tuples(spark, PRICE_INDEX, (2030, 1100))
    creep = thresholds.compute_inflation_creep(
        *three_filings, staged(TAX, ""), prices, AuditLimits(revenue=100)
    )
    assert collect_sorted(creep) == [(2030, None, 3, 2, 1, 1, 0.5)]


def test_compare_scenarios_handles_many_scenarios(spark, three_filings):
    scenarios = df_from_tuples(
        spark, AUDIT_THRESHOLDS, *((str(n), n, 0) for n in range(120))
    )
    comparison = thresholds.compare_scenarios(*three_filings, scenarios)
    assert dict(collect_sorted(comparison, "scenario", "over_filings")) == {
        str(limit): sum(revenue > limit for revenue in (100, 110, 111))
        for limit in range(120)
    }


def test_capacity_neutral_limit_uses_given_base_year(three_filings):
    limit = thresholds.compute_capacity_neutral_limit(*three_filings, base_year=2030)
    assert collect_sorted(limit) == [(2030, 1, 3, 110, 1)]


def test_backlog_clamps_open_date_to_calendar_start(staged):
    filing = ("A", date(1999, 12, 30), date(2000, 1, 3))
    general = staged(
        GENERAL, "reg_code period_end submission_date", filing, filing, audited="Jah"
    )
    assert collect_sorted(
        timeliness.compute_daily_backlog(general, deadline_days=2)
    ) == [
        (date(2000, 1, 1), 1, 0, 0),
        (date(2000, 1, 2), 1, 0, 1),
        (date(2000, 1, 3), 1, 1, 1),
    ]


@pytest.mark.parametrize(("tolerance", "expected"), [(2, []), (1, [("r", 10, 2, -1)])])
def test_balance_sheet_check_applies_rounding_tolerance(staged, tolerance, expected):
    line_items = [("Assets", 10), ("CurrentAssets", 8), ("Equity", 11)]
    financial = staged(
        FINANCIAL, "element_eng element_value", *line_items, report_id="r"
    )
    assert (
        collect_sorted(consistency.find_unbalanced_sheets(financial, tolerance))
        == expected
    )


def test_file_health_check_reports_each_finding_type(spark, staged):
    # Synthetic files, one of which is deliberately malformed.
    lines_by_finding = {
        "sound": make_csv_file(TAX, "reg_code", *[["A"]] * 9),
        "shrunk": make_csv_file(TAX, "reg_code", *[["A"]] * 8),
        "emptied": make_csv_file(TAX, "reg_code"),
        "damaged": [*make_csv_file(TAX, "reg_code", *[["A"]] * 18), "cut;short"],
    }
    findings_by_key = {
        f"tax_data/{finding}/2023_i_kvartal.csv": finding
        for finding in lines_by_finding
    }
    lines = make_lines_df(
        spark,
        {key: lines_by_finding[finding] for key, finding in findings_by_key.items()},
    )
    health = deliveries.check_file_health(
        staged(TAX, "source_file", *list(zip(findings_by_key)) * 10), lines, TAX
    )
    assert dict(collect_sorted(health, "source_file", "finding")) == findings_by_key


def test_weeks_are_not_split_at_month_or_year_boundaries(staged):
    days = [
        date(2022, 6, 30),
        *[date(2022, 7, 1)] * 2,
        date(2021, 12, 31),
        date(2022, 1, 1),
    ]
    rows = [(f"r{number}", day) for number, day in enumerate([*days, date(1999, 1, 3)])]
    general = staged(GENERAL, "report_id submission_date", *rows, rows[0])
    assert collect_sorted(timeliness.count_weekly_submissions(general)) == [
        (date(1998, 12, 28), 1998, 53, 1, 0, 1, date(1999, 1, 3), 1),
        (date(2021, 12, 27), 2021, 52, 2, 0, 1, date(2022, 1, 1), 1),
        (date(2022, 6, 27), 2022, 26, 3, 0, 0, date(2022, 7, 1), 2),
    ]


def test_recent_year_filings_are_extrapolated_from_prior_year_growth(staged):
    general = staged(
        GENERAL,
        "reg_code fiscal_year submission_date",
        ("A", 2022, date(2022, 5, 1)),
        ("B", 2022, date(2023, 3, 31)),
        ("C", 2022, date(2023, 4, 1)),
        ("A", 2023, date(2024, 2, 1)),
        ("B", 2023, date(2024, 4, 1)),
    )
    estimates = timeliness.estimate_final_filings(general, cutoff=date(2024, 3, 31))
    assert collect_sorted(estimates) == [
        (2022, False, 15, 3, 3, 1),
        (2023, False, 3, 1, 1.5, 1 / 1.5),
    ]
