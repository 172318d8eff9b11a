"""Predict from early tax figures whether an entity-year will be audited.

To prevent data leakage, a model is trained only on years before the one it scores.
"""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.analytics.audits import LAST_YEAR
from filinghouse.prediction import features
from filinghouse.prediction.evaluation import classification_metrics
from filinghouse.prediction.features import HORIZONS, LAST_EARLY_QUARTER
from filinghouse.prediction.linear import (
    TERMS_SCHEMA,
    Features,
    LinearModel,
    fit_logistic,
)
from filinghouse.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, schema_of
from filinghouse.scratch import cut_lineage
from filinghouse.sources.literals import literal_table
from filinghouse.sources.tables import Table
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import run_concurrently

log = logging.getLogger(__name__)

_AMOUNTS = ("revenue", "state_taxes", "labour_taxes")
_MEASURES = (*_AMOUNTS, "mean_employees", "quarters_seen")

_SCORES_SCHEMA = schema_of(
    reg_code=TEXT, year=INT, quarters_used=INT, probability=DOUBLE
)
_METRICS_SCHEMA = schema_of(year=INT, tp=LONG, fp=LONG, fn=LONG, tn=LONG, auc=DOUBLE)
_TRIALS_SCHEMA = schema_of(
    year=INT, quarters_used=INT, train_rows=LONG, saw_both_labels=BOOLEAN
)


def train(examples: DataFrame, before_year: int) -> LinearModel:
    """Fit the audit model on examples from years before ``before_year``."""
    train_df = examples.filter(F.col("year") < before_year)
    return fit_logistic(
        train_df, _build_features(_MEASURES), F.col("audited"), regParam=1e-3, tol=1e-5
    )


def with_probability(measures: DataFrame, model: LinearModel) -> DataFrame:
    """Add the audit ``log_odds``, ``probability`` and ``predicted`` label columns."""
    return (
        measures.withColumn("log_odds", model.score(_build_features(_MEASURES)))
        .withColumn("probability", 1 / (1 + F.exp(-F.col("log_odds"))))
        .withColumn("predicted", F.col("probability") >= 0.5)
    )


def score_holdout(
    tax: DataFrame, general: DataFrame, year: int = LAST_YEAR
) -> tuple[DataFrame, LinearModel]:
    """Train on prior years; return the holdout year's scored Q1-Q3 examples and the model."""
    tax_history = tax.filter(F.col("year") <= year)
    examples = cut_lineage(
        features.examples(tax_history, general, [LAST_EARLY_QUARTER])
    )
    model = train(examples, year)
    return with_probability(examples.filter(F.col("year") == year), model), model


def predict_year(
    warehouse: Warehouse, tax: DataFrame, general: DataFrame, test_year: int = LAST_YEAR
) -> DataFrame:
    """Predict a completed year's audits from Q1-Q3 data; publish the AUC and confusion matrix."""
    scored, _ = score_holdout(tax, general, test_year)
    metrics = (
        classification_metrics(scored, ["year"])
        .select(*_METRICS_SCHEMA.names)
        .collect()
    )
    log.info("audit model on the held-out year: %s", metrics)
    table = warehouse.published("audit_model_quality", _METRICS_SCHEMA)
    table.overwrite(literal_table(warehouse.spark, metrics, _METRICS_SCHEMA))
    return scored.select("reg_code", "audited", "probability", "predicted")


def explain_predictions(
    tax: DataFrame, general: DataFrame, test_year: int = LAST_YEAR
) -> DataFrame:
    """Return feature contributions for ``predict_year``, one row per entity and tax measure.

    ``contribution`` is the measure's effect on the entity's log odds relative to the average
    training example, so an entity's contributions sum to its total difference from that baseline.
    ``importance`` ranks the measures by absolute contribution, with 1 for the largest.
    """
    scored, model = score_holdout(tax, general, test_year)

    def build_attribution(measure: str) -> Column:
        contribution = model.contribution(_build_features([measure]))
        return F.struct(
            (-F.abs(contribution)).alias("weakness"),
            F.lit(measure).alias("measure"),
            F.col(measure).cast(DOUBLE).alias("measure_value"),
            contribution.alias("contribution"),
        )

    attributions = F.sort_array(F.array(*map(build_attribution, _MEASURES)))
    log_odds_delta = F.col("reason.contribution")
    return scored.select(
        "*", F.posexplode(attributions).alias("place", "reason")
    ).select(
        "reg_code",
        "year",
        "probability",
        (F.col("place") + 1).alias("importance"),
        "reason.measure",
        "reason.measure_value",
        log_odds_delta,
        F.when(log_odds_delta > 0, "raises")
        .when(log_odds_delta < 0, "lowers")
        .otherwise("none")
        .alias("effect"),
    )


def backtest(
    tax: DataFrame,
    general: DataFrame,
    test_years: Sequence[int] = (2021, 2022, 2023),
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Fit a model for each test year and horizon, and evaluate it on that year.

    Examples are built once, models are fitted concurrently, and all scoring runs in a single pass.
    """
    spark = tax.sparkSession
    trial_keys = ["year", "quarters_used"]
    year, horizon = map(F.col, trial_keys)
    examples = cut_lineage(
        features.examples(tax.filter(year <= max(test_years)), general, horizons)
    )
    trials = list(product(test_years, horizons))
    fitted = run_concurrently(
        spark, [partial(train, examples.filter(horizon == h), y) for y, h in trials]
    )
    models = dict(zip(trials, fitted, strict=True))

    feature_cols = _build_features(_MEASURES)
    log_odds = F.coalesce(
        *(
            F.when((year == y) & (horizon == h), m.score(feature_cols))
            for (y, h), m in models.items()
        )
    )
    scored = examples.filter(year.isin(*test_years)).withColumn("log_odds", log_odds)
    training_stats = [
        (y, h, m.examples, 0 < m.mean_label < 1) for (y, h), m in models.items()
    ]
    confusion_cols = ["tp", "fp", "fn", "tn"]
    return (
        literal_table(spark, training_stats, _TRIALS_SCHEMA)
        .join(classification_metrics(scored, trial_keys), trial_keys, "left")
        .fillna(0, confusion_cols)
        .select(
            year.alias("test_year"),
            horizon,
            "train_rows",
            sum(map(F.col, confusion_cols)).alias("test_rows"),
            (F.col("tp") + F.col("fn")).alias("test_audited"),
            *confusion_cols,
            F.when(F.col("saw_both_labels"), F.col("auc")).alias("auc"),
        )
    )


def fit_interpretable_coefficients(
    tax: DataFrame, general: DataFrame, penalty: float = 0.005
) -> DataFrame:
    """Fit a three-feature model on all labelled years and return its coefficients.

    Features are log-transformed but not standardized, so a coefficient is the change in log odds
    when its measure grows by a factor of e. ``penalty`` is the L2 multiplier on the sum of squared
    weights. The result is empty unless both classes are present.
    """
    model = fit_logistic(
        cut_lineage(features.examples(tax, general, [LAST_EARLY_QUARTER])),
        {
            name: _clipped_log1p(F.col(name))
            for name in ("revenue", "state_taxes", "mean_employees")
        },
        F.col("audited"),
        regParam=2 * penalty,
        standardization=False,
        tol=1e-10,
        maxIter=500,
    )
    terms = model.to_table(tax.sparkSession).select("term", "coefficient", "examples")
    return terms.filter(F.lit(0 < model.mean_label < 1))


def score_open_year(
    warehouse: Warehouse, tax: DataFrame, general: DataFrame
) -> DataFrame:
    """Train and store a model for the latest year's horizon, and publish that year's scores."""
    year, horizon = features.get_open_year(tax)
    examples = cut_lineage(
        features.examples(tax.filter(F.col("year") < year), general, [horizon])
    )
    _model_table(warehouse, horizon).overwrite(
        train(examples, year).to_table(warehouse.spark)
    )
    return publish_scores(warehouse, tax.filter(F.col("year") == year), horizon)


def publish_scores(warehouse: Warehouse, tax: DataFrame, horizon: int) -> DataFrame:
    """Score entity-years with the stored model for ``horizon``, then write and return the scores."""
    model = LinearModel.from_table(_model_table(warehouse, horizon).read())
    scores_table = warehouse.published("audit_scores", _SCORES_SCHEMA)
    scores_table.overwrite(
        with_probability(features.early_measures(tax, [horizon]), model)
    )
    return scores_table.read()


def _model_table(warehouse: Warehouse, horizon: int) -> Table:
    return warehouse.published(f"audit_model_after_q{horizon}", TERMS_SCHEMA)


def _build_features(measures: Sequence[str]) -> Features:
    """Build log-scaled features, averaged per quarter for amounts, with missing-value indicators.

    An indicator flags a null or non-positive measure. Its weight acts as the imputed value, so
    imputation is also learned during training.
    """
    columns = {}
    for name in measures:
        log_value = _clipped_log1p(
            F.col(name) / F.col("quarters_seen") if name in _AMOUNTS else F.col(name)
        )
        columns[name] = log_value
        if name != "quarters_seen":
            columns[f"no_{name}"] = (log_value == 0).cast(DOUBLE)
    return columns


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))
