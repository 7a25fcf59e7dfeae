"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans import (
    exchanges,
    ground_truth,
    insights,
    live,
    maintenance,
    monitoring,
    runs,
    scoring,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        exchanges,
        ground_truth,
        scoring,
        runs,
        live,
        monitoring,
        insights,
        maintenance,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
