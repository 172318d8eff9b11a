"""Entry points that run the prediction jobs on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from filinghouse.prediction import (
    audit_model,
    demand,
    evaluation,
    features,
    revenue_forecast,
)
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.warehouse import Warehouse


def early_tax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each entity-year's features as of Q1, Q2 and Q3, with its audit label."""
    data = Dataset(spark, data_dir)
    return features.early_features(data.tax, data.general)


def early_revenue_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate year-to-date revenue as an audit predictor and find the best cutoff."""
    data = Dataset(spark, data_dir)
    return evaluation.revenue_cutoffs(features.examples(data.tax, data.general))


def predict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from Q1-Q3 tax data which entities were audited for the last completed year."""
    data = Dataset(spark, data_dir)
    return audit_model.predict_year(Warehouse.scratch(spark), data.tax, data.general)


def audit_prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tax measure's contribution to each entity's audit prediction."""
    data = Dataset(spark, data_dir)
    return audit_model.explain_predictions(data.tax, data.general)


def audit_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the audit model across past years and horizons."""
    data = Dataset(spark, data_dir)
    return audit_model.backtest(data.tax, data.general)


def audit_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed audit rates on a holdout year."""
    data = Dataset(spark, data_dir)
    scored, _ = audit_model.score_holdout(data.tax, data.general)
    return evaluation.calibration(scored)


def audit_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of an audit model fitted on revenue, taxes and employee count."""
    data = Dataset(spark, data_dir)
    return audit_model.fit_interpretable_coefficients(data.tax, data.general)


def score_open_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store an audit model, then score entities for the year in progress."""
    data = Dataset(spark, data_dir)
    return audit_model.score_open_year(Warehouse.scratch(spark), data.tax, data.general)


def expected_audits_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast audit demand per field of activity for the year in progress."""
    data = Dataset(spark, data_dir)
    return demand.expected_audits(data.tax, data.general)


def audit_demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the audit demand forecast on completed years using Q1-Q2 tax data."""
    data = Dataset(spark, data_dir)
    return demand.backtest(data.tax, data.general)


def forecast_annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast reported revenue from Q1-Q3 data; flag entities likely to exceed the audit limit."""
    data = Dataset(spark, data_dir)
    return revenue_forecast.forecast_revenue(data.tax, data.general, data.financial)
