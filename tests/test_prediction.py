"""Tests that evaluate the prediction models against simple baselines on holdout years."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from filinghouse.analytics.timeliness import estimate_final_filings
from filinghouse.prediction import audit_model, demand, queries
from filinghouse.prediction.evaluation import calibration, classification_metrics
from filinghouse.prediction.linear import fit_least_squares
from filinghouse.prediction.revenue_forecast import forecast_revenue
from filinghouse.schemas import BOOLEAN, DOUBLE, INT, TEXT, schema_of
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import GENERAL, TAX
from filinghouse.statements import statement
from filinghouse.steps import InputError
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    df_from_dicts,
    make_records,
    collect_sorted,
    df_from_tuples,
)


@pytest.fixture(scope="module")
def data(spark, medium_data):
    return Dataset(spark, medium_data)


def load_labelled_examples(data_dir, quarters_used=3):
    """Load labelled examples using the reference SQL, filling missing values with 0."""
    features = connect_duckdb(data_dir).sql(statement("early_tax_features"))
    examples = features.filter(
        f"audited IS NOT NULL AND quarters_used = {quarters_used}"
    )
    return examples.df().fillna(0)


def compute_roc_auc(scores, labels):
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_predictions_meet_baselines_and_publish_metrics(warehouse, data):
    examples = load_labelled_examples(data.folder)
    holdout = examples[examples.year == 2023]
    predictions = audit_model.predict_year(warehouse, data.tax, data.general).toPandas()
    merged = predictions.merge(holdout, on=["reg_code", "audited"], validate="1:1")
    assert len(merged) == len(predictions) == len(holdout)

    auc = compute_roc_auc(merged.probability, merged.audited)
    base_rate = examples[examples.year < 2023].audited.mean()
    assert auc > compute_roc_auc(merged.revenue, merged.audited) - 0.01
    baseline_brier_score = ((base_rate - merged.audited) ** 2).mean()
    assert ((merged.probability - merged.audited) ** 2).mean() < baseline_brier_score

    table = f"published{warehouse.suffix}.audit_model_quality"
    (metrics,) = warehouse.spark.table(table).collect()
    assert metrics.auc == pytest.approx(auc, abs=1e-5)
    assert metrics.tp == (merged.predicted & merged.audited).sum()
    assert metrics.tn == (~merged.predicted & ~merged.audited).sum()


def test_future_labels_and_fourth_quarters_do_not_leak_into_predictions(data):
    flipped_label = F.expr(
        "IF(fiscal_year < 2023, audited, IF(audited = 'Jah', 'Ei', 'Jah'))"
    )
    perturbed_revenue = F.expr("IF(quarter = 4 OR year > 2023, -1, revenue)")
    original_df, _ = audit_model.score_holdout(data.tax, data.general)
    perturbed_df, _ = audit_model.score_holdout(
        data.tax.withColumn("revenue", perturbed_revenue),
        data.general.withColumn("audited", flipped_label),
    )
    assert_same_rows(
        *(
            collect_sorted(df, "reg_code", "probability")
            for df in (original_df, perturbed_df)
        )
    )


def test_feature_contributions_sum_to_log_odds_up_to_a_constant(data):
    explanations = audit_model.explain_predictions(data.tax, data.general).toPandas()
    by_entity = explanations.sort_values("importance").groupby("reg_code")
    probability = by_entity.probability.first()
    base_log_odds = (
        np.log(probability / (1 - probability)) - by_entity.contribution.sum()
    )
    assert np.ptp(base_log_odds) < 1e-6
    assert by_entity.contribution.apply(
        lambda values: values.abs().is_monotonic_decreasing
    ).all()
    assert ((explanations.effect == "raises") == (explanations.contribution > 0)).all()


def test_every_backtest_meets_revenue_baseline_auc_within_tolerance(data):
    folds = audit_model.backtest(data.tax, data.general).collect()
    assert (
        len({(fold.test_year, fold.quarters_used) for fold in folds}) == len(folds) == 9
    )
    for fold in folds:
        examples = load_labelled_examples(data.folder, fold.quarters_used)
        holdout = examples[examples.year == fold.test_year]
        assert fold.train_rows == (examples.year < fold.test_year).sum()
        assert fold.test_rows == fold.tp + fold.fp + fold.fn + fold.tn == len(holdout)
        assert fold.test_audited == fold.tp + fold.fn == holdout.audited.sum()
        assert fold.auc > compute_roc_auc(holdout.revenue, holdout.audited) - 0.03


@pytest.mark.parametrize("folder", ["medium_data", "messy_data"])
def test_coefficients_match_newtons_method(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    examples = load_labelled_examples(data_dir)
    terms = ["revenue", "state_taxes", "mean_employees"]
    x = np.c_[
        np.ones(len(examples)), np.log1p(examples[terms].clip(lower=0).to_numpy(float))
    ]
    weights = np.zeros(4)
    ridge = np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (p - examples.audited.to_numpy(float)) / len(x) + ridge @ weights
        )
        weights -= (
            np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient) / 2
        )

    rows_by_term = {
        row.term: row
        for row in queries.audit_model_coefficients(spark, data_dir).collect()
    }
    for term, weight in zip(["intercept", *terms], weights, strict=True):
        assert rows_by_term[term].coefficient == pytest.approx(
            weight, rel=1e-3, abs=1e-4
        )
        assert rows_by_term[term].examples == len(x)


def test_open_year_is_scored_with_saved_model(warehouse, data):
    with pytest.raises(InputError, match="no model"):
        audit_model.publish_scores(warehouse, data.tax, horizon=2)
    scores = audit_model.score_open_year(warehouse, data.tax, data.general).toPandas()
    open_year_df = data.tax.where("year = 2024 AND reg_code IS NOT NULL")
    assert sorted(scores.reg_code) == sorted(
        {row.reg_code for row in open_year_df.collect()}
    )
    assert set(zip(scores.year, scores.quarters_used, strict=True)) == {(2024, 2)}

    examples = load_labelled_examples(data.folder, quarters_used=2).query("year < 2024")
    assert 0.5 < scores.probability.mean() / examples.audited.mean() < 2
    labelled_scores = scores.merge(examples[examples.year == 2023], on="reg_code")
    assert compute_roc_auc(labelled_scores.probability, labelled_scores.audited) > 0.8

    rescored_df = audit_model.publish_scores(warehouse, open_year_df, horizon=2)
    assert_same_rows(rescored_df.collect(), scores.itertuples(index=False))


def test_revenue_forecast_beats_run_rate_baseline_without_target_leakage(data):
    examples = (
        connect_duckdb(data.folder)
        .sql(statement("revenue_examples"))
        .filter("year = 2023")
    )
    forecast_df = forecast_revenue(data.tax, data.general, data.financial)
    columns = ["reg_code", "early_revenue", "reported_revenue"]
    assert_same_rows(
        collect_sorted(forecast_df, *columns), examples.select(*columns).fetchall()
    )

    results = forecast_df.toPandas()
    baseline_error = (
        np.log(results.early_revenue * 4 / 3 / results.reported_revenue) ** 2
    ).mean()
    assert (
        np.log(results.forecast / results.reported_revenue) ** 2
    ).mean() < baseline_error
    assert (results.forecast_over == (results.forecast > 2_000_000)).all()

    report_years_df = data.general.groupBy("report_id").agg(
        F.min("fiscal_year").alias("first_year")
    )
    perturbed_financial_df = data.financial.join(
        report_years_df, "report_id"
    ).withColumn(
        "element_value", F.expr("element_value * IF(first_year >= 2023, 3, 1)")
    )
    perturbed_forecast_df = forecast_revenue(
        data.tax, data.general, perturbed_financial_df
    )
    assert_same_rows(
        *(
            collect_sorted(df, "reg_code", "forecast")
            for df in (forecast_df, perturbed_forecast_df)
        )
    )


def test_single_class_training_data_yields_base_rate_and_no_coefficients(spark):
    entity_years = [("A", 2021), ("A", 2022), ("A", 2023)]
    tax_df = df_from_dicts(
        spark, TAX.schema, make_records("reg_code year", *entity_years, quarter=1)
    )
    reports = ((code, year, date(year, 12, 31)) for code, year in entity_years)
    general_df = df_from_dicts(
        spark, GENERAL.schema, make_records("reg_code fiscal_year period_end", *reports)
    )
    scored_df, _ = audit_model.score_holdout(tax_df, general_df)
    assert_same_rows(
        collect_sorted(scored_df, "reg_code", "probability"), [("A", 0.25)]
    )
    assert audit_model.fit_interpretable_coefficients(tax_df, general_df).isEmpty()


def test_metrics_count_auc_ties_as_half_and_zero_log_odds_as_positive(spark):
    scored_df = df_from_tuples(
        spark,
        schema_of(year=INT, log_odds=DOUBLE, audited=BOOLEAN),
        *[
            (1, 2.0, True),
            (1, 0.0, True),
            (1, 0.0, False),
            (1, -1e-9, False),
            (2, -1.0, True),
        ],
    )
    assert collect_sorted(classification_metrics(scored_df, ["year"])) == [
        (1, 2, 1, 0, 1, 3.5 / 4),
        (2, 0, 0, 1, 0, None),
    ]


def test_calibration_assigns_probability_one_to_top_bin(spark):
    schema = schema_of(probability=DOUBLE, audited=BOOLEAN)
    scored_df = df_from_tuples(spark, schema, (0.0, False), (0.5, False), (1.0, True))
    assert collect_sorted(calibration(scored_df, bands=2)) == [
        (0, 1, 0, 0, 0),
        (0.5, 2, 0.75, 0.5, 0.125),
    ]


def test_expected_audits_sum_probabilities_by_activity(spark):
    schema = schema_of(reg_code=TEXT, year=INT, emtak=TEXT, probability=DOUBLE)
    rows = [
        ("A", 2024, "mills", 0.5),
        ("B", 2024, "mills", 0.1),
        ("C", 2024, None, 1.0),
    ]
    filings = [("A", 2023), ("A", 2023), ("B", 2022), ("C", 2024)]
    general_df = df_from_dicts(
        spark,
        GENERAL.schema,
        make_records("reg_code fiscal_year", *filings, audited="Jah"),
    )
    assert_same_rows(
        demand.aggregate_by_activity(
            df_from_tuples(spark, schema, *rows), general_df
        ).collect(),
        [("mills", 2024, 2, 0.6, math.sqrt(0.34), 1), (None, 2024, 1, 1.0, 0.0, 0)],
    )


@pytest.mark.parametrize("year", [2022, 2023])
def test_first_two_quarters_predict_audit_count_of_scored_entities(
    spark, large_data, year
):
    data = Dataset(spark, large_data)
    midyear_tax_df = data.tax.where(f"year < {year} OR year = {year} AND quarter <= 2")
    expected = (
        demand.expected_audits(midyear_tax_df, data.general)
        .toPandas()
        .expected_audits.sum()
    )
    audited_df = data.general.where(f"fiscal_year = {year} AND audited = 'Jah'").select(
        "reg_code"
    )
    actual = audited_df.intersect(
        midyear_tax_df.where(f"year = {year}").select("reg_code")
    ).count()
    # Report data ends in July 2024; based on prior years, a fifth of 2023's audits are not yet filed.
    filing_estimate = (
        estimate_final_filings(data.general)
        .where(f"audited AND fiscal_year = {year}")
        .first()
    )
    assert expected * filing_estimate.completeness == pytest.approx(actual, rel=0.08)


def test_demand_forecast_approximates_total_and_beats_base_rate(spark, large_data):
    data = Dataset(spark, large_data)
    results = demand.backtest(data.tax, data.general, (2020, 2021, 2022)).toPandas()
    for year in (2021, 2022):
        holdout = results[results.test_year == year]
        prior_years = results[results.test_year < year]
        actual = holdout.actual_audits
        errors = holdout.expected_audits - holdout.actual_audits
        assert abs(errors.sum()) <= max(
            0.08 * actual.sum(), 2.5 * math.sqrt(actual.sum())
        )
        baseline = (
            holdout.entities
            * prior_years.actual_audits.sum()
            / prior_years.entities.sum()
        )
        assert errors.abs().sum() < (baseline - actual).abs().sum()


def test_trained_model_is_calibrated_and_contributions_are_additive(spark, medium_data):
    bins = queries.audit_model_calibration(spark, medium_data).toPandas()
    bin_sizes, predicted, observed = (
        bins.iloc[:, col_index] for col_index in (1, 2, 3)
    )
    assert bin_sizes.sum() == (load_labelled_examples(medium_data).year == 2023).sum()
    assert np.average((predicted - observed).abs(), weights=bin_sizes) < 0.05

    explanations = (
        queries.audit_prediction_reasons(spark, medium_data)
        .toPandas()
        .groupby("reg_code")
    )
    probability = explanations.probability.first()
    assert (
        np.ptp(
            np.log(probability / (1 - probability)) - explanations.contribution.sum()
        )
        < 1e-6
    )


def test_regression_fits_with_fewer_examples_than_features(spark):
    df = df_from_tuples(spark, schema_of(x=DOUBLE), (1.0,), (3.0,))
    features = {"x": F.col("x"), "square": F.col("x") ** 2, "constant": F.lit(1.0)}
    model = fit_least_squares(df, features, F.col("x") * 2, regParam=0.01)
    assert [y for (y,) in collect_sorted(df, model.score(features))] == pytest.approx(
        [2, 6], abs=0.05
    )
