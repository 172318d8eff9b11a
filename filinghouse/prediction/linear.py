"""Linear models fitted with MLlib and scored with native column expressions.

A fitted model is kept as plain coefficients, so it can be stored as a human-readable table,
scored within whole-stage codegen, and decomposed exactly into per-feature contributions.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinghouse.schemas import DOUBLE, LONG, TEXT, schema_of
from filinghouse.sources.literals import literal_table
from filinghouse.steps import InputError

log = logging.getLogger(__name__)

Features = Mapping[str, Column]

INTERCEPT = "intercept"
TERMS_SCHEMA = schema_of(term=TEXT, coefficient=DOUBLE, mean=DOUBLE, examples=LONG)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature, with the means and size of the training set."""

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]
    mean_label: float
    examples: int

    def score(self, features: Features) -> Column:
        """Return the intercept plus the weighted feature sum (log odds for a logistic model)."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def contribution(self, features: Features) -> Column:
        """Return the contribution of ``features`` to the score, relative to their training means."""
        terms = (
            (features[name] - self.means[name]) * self.weights[name]
            for name in features
        )
        return sum(terms, F.lit(0.0))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row per term. The intercept's ``mean`` is the label mean."""
        terms = [(INTERCEPT, self.intercept, self.mean_label)]
        terms += [
            (name, weight, self.means[name]) for name, weight in self.weights.items()
        ]
        return literal_table(
            spark, [(*term, self.examples) for term in terms], TERMS_SCHEMA
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        """Deserialize a model from the output of ``to_table``."""
        terms = {row.term: row for row in sorted(df.collect())}
        if INTERCEPT not in terms:
            raise InputError("no model has been trained and stored yet")
        intercept_row = terms.pop(INTERCEPT)
        weights = {name: row.coefficient for name, row in terms.items()}
        means = {name: row.mean for name, row in terms.items()}
        return cls(
            intercept_row.coefficient,
            weights,
            means,
            intercept_row.mean,
            intercept_row.examples,
        )


def fit_logistic(
    df: DataFrame, features: Features, label: Column, **params
) -> LinearModel:
    """Fit a logistic regression, passing ``params`` to the MLlib estimator.

    If either class is missing, return an intercept-only model predicting the smoothed base rate.
    """
    train_df, baseline = _prepare_training_data(df, features, label)
    if 0 < baseline.mean_label < 1:
        return _fit_estimator(
            baseline, LogisticRegression(family="binomial", **params), train_df
        )
    log.warning(
        "%d examples do not hold both labels; using their base rate", baseline.examples
    )
    positives = baseline.mean_label * baseline.examples
    log_odds = math.log((positives + 1) / (baseline.examples - positives + 1))
    return replace(baseline, intercept=log_odds)


def fit_least_squares(
    df: DataFrame, features: Features, label: Column, **params
) -> LinearModel:
    """Fit a linear regression in a single pass.

    A positive ``regParam`` keeps the fit well-posed for any non-empty training set. If the
    training set is empty, the model predicts 0.
    """
    train_df, baseline = _prepare_training_data(df, features, label)
    if not baseline.examples:
        log.warning("there are no examples to fit a regression to")
        return baseline
    return _fit_estimator(
        baseline, LinearRegression(solver="normal", **params), train_df
    )


def _prepare_training_data(
    df: DataFrame, features: Features, label: Column
) -> tuple[DataFrame, LinearModel]:
    """Return the assembled MLlib training data and a zero-weight baseline model with its means."""
    labelled = df.select(label.cast(DOUBLE), *features.values()).toDF(
        "label", *features
    )
    count, *averages = labelled.agg(F.count("*"), *map(F.avg, labelled.columns)).first()
    means = {
        name: mean or 0.0 for name, mean in zip(labelled.columns, averages, strict=True)
    }
    mean_label = means.pop("label")
    baseline = LinearModel(0.0, dict.fromkeys(features, 0.0), means, mean_label, count)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(labelled).select("label", "features"), baseline


def _fit_estimator(
    baseline: LinearModel,
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
) -> LinearModel:
    fitted = estimator.fit(train_df)
    weights = dict(
        zip(baseline.weights, map(float, fitted.coefficients.toArray()), strict=True)
    )
    return replace(baseline, intercept=fitted.intercept, weights=weights)
