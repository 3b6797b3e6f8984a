"""Registry of the queries that run on a warehouse directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickledger.models import queries as models
from clickledger.plans import queries as plans
from clickledger.quality import queries as quality
from clickledger.reports import queries as reports
from clickledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (reports, quality, models, plans, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
