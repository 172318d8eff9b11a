"""Approximate distinct counts and quantiles using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.values import all_not_null
from filinghouse.schemas import BINARY, INT, LONG, TEXT, schema_of
from filinghouse.sources.warehouse import Warehouse

# 2^14 registers: about 16 kB per sketch, for a standard error of 0.8%.
_SKETCH_PRECISION = 14
_SKETCH_SCHEMA = schema_of(emtak_field=TEXT, year=INT, row_count=LONG, sketch=BINARY)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
_PERCENTILES = (25, 50, 75, 95, 99)


def store_taxpayer_sketches(warehouse: Warehouse, tax: DataFrame) -> DataFrame:
    """Write a HyperLogLog sketch of taxpayers per activity and year, and return the table."""
    # Hash first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("reg_code"), _SKETCH_PRECISION)
    table = warehouse.published("taxpayer_sketches", _SKETCH_SCHEMA)
    table.overwrite(
        tax.filter(all_not_null("reg_code"))
        .groupBy("emtak_field", "year")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )
    return table.read()


def estimate_taxpayer_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct taxpayers by activity, by year, by both and overall."""
    grains = F.lit(["activity_year", "activity", "year", "all"])
    return (
        sketches.cube("emtak_field", "year")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("taxpayers"),
        )
        .select("grain", "emtak_field", "year", "row_count", "taxpayers")
    )


def estimate_figure_quantiles(financial: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of each reported figure per year."""
    value = F.col("element_value")
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY)
    return (
        financial.filter(all_not_null("element_eng", "element_value"))
        .groupBy("year", "element_eng")
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(_PERCENTILES)),
        )
    )
