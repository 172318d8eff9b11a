"""Binary classification metrics for audit predictions. All metrics are computed exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.values import or_zero, divide_if_positive, all_not_null
from filinghouse.operators.ordered import with_counts_below

# Use decimal because the product of two row counts can overflow a 64-bit integer.
_COUNT_TYPE = "decimal(18, 0)"


def classification_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ROC AUC and its confusion matrix at a probability threshold of 0.5.

    ``scored`` must have ``log_odds`` and ``audited``. AUC is null unless both classes are present.
    """
    predicted_positive = F.col("score") >= 0

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    return (
        _cumulative_score_histogram(scored, keys, F.col("log_odds"))
        .groupBy(*keys)
        .agg(
            sum_if("yes", predicted_positive).alias("tp"),
            sum_if("no", predicted_positive).alias("fp"),
            sum_if("yes", ~predicted_positive).alias("fn"),
            sum_if("no", ~predicted_positive).alias("tn"),
            _area_under_curve().alias("auc"),
        )
    )


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Compare predicted and observed audit rates in equal-width ``probability`` bins.

    Summing probabilities into expected audit counts is only valid if the two rates agree.
    """
    probability = F.col("probability")
    outcome = F.col("audited").cast("double")
    band = F.least(F.floor(probability * bands), F.lit(bands - 1))
    return scored.groupBy((band / bands).alias("band_start")).agg(
        F.count("*").alias("examples"),
        F.avg(probability).alias("predicted_share"),
        F.avg(outcome).alias("audited_share"),
        F.avg(F.pow(probability - outcome, 2)).alias("mean_squared_error"),
    )


def revenue_cutoffs(examples: DataFrame) -> DataFrame:
    """Compute the AUC and best cutoff per horizon, with year-to-date revenue as the only predictor.

    The best cutoff maximizes Youden's J: the true positive rate minus the false positive rate.
    """
    positives = F.col("yes_total")
    negatives = F.col("no_total")
    tp = positives - F.col("yes_below")
    fp = negatives - F.col("no_below")
    scaled_youden_j = (
        tp.cast(_COUNT_TYPE) * negatives - fp.cast(_COUNT_TYPE) * positives
    )
    candidate = F.struct(
        scaled_youden_j.alias("gain"),
        F.col("score").alias("cutoff"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
    )
    return (
        _cumulative_score_histogram(examples, ["quarters_used"], or_zero("revenue"))
        .groupBy("quarters_used")
        .agg(
            F.sum("yes").alias("positives"),
            F.sum("no").alias("negatives"),
            _area_under_curve().alias("auc"),
            F.max(candidate).alias("best"),
        )
        .filter(all_not_null("auc"))
        .select("*", "best.*")
        .drop("best", "gain")
    )


def _cumulative_score_histogram(
    df: DataFrame, keys: Sequence[str], score: Column
) -> DataFrame:
    histogram = df.groupBy(*keys, score.alias("score")).agg(
        F.count_if("audited").alias("yes"), F.count_if(~F.col("audited")).alias("no")
    )
    return with_counts_below(histogram, keys, "score", ["yes", "no"])


def _area_under_curve() -> Column:
    """Aggregate AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    numerator = F.sum(
        F.col("yes").cast(_COUNT_TYPE) * (2 * F.col("no_below") + F.col("no"))
    )
    denominator = F.sum("yes").cast(_COUNT_TYPE) * (2 * F.sum("no"))
    return divide_if_positive(numerator.cast("double"), denominator.cast("double"))
