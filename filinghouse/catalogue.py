"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filinghouse.analytics import queries as analytics
from filinghouse.ingest import queries as ingest
from filinghouse.plans import queries as plans
from filinghouse.prediction import queries as prediction
from filinghouse.quality import queries as quality
from filinghouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, plans, quality, analytics, prediction, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
