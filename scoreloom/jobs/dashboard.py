"""Build the datasets for the monitoring dashboard."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.monitoring import deviation, latest, trends
from scoreloom.session import run_concurrently
from scoreloom.sources.folders import VersionedFolder
from scoreloom.sources.tables import Store

_ROW_COUNTS = {
    "run_trend": "trend_rows",
    "scorer_pass_rates": "scorer_rows",
    "category_breakdown": "category_rows",
    "failing_examples": "failing_rows",
    "deviation": "deviation_rows",
}


def refresh(history: Store, output_folder: str) -> DataFrame:
    """Write the six dashboard datasets as Parquet, replacing their previous versions.

    Returns one row with the latest run's key metrics (null if there are no runs) and the other datasets' row counts.
    """
    spark = history.spark
    runs = history.read("eval_runs")
    latest_results = latest.get_latest_run_results(runs, history.read("eval_results"))
    datasets = {
        "run_trend": lambda: trends.run_trend(runs),
        "scorer_pass_rates": lambda: trends.scorer_pass_rates(
            history.read("eval_scores_long"), runs
        ),
        "category_breakdown": lambda: latest.category_breakdown(latest_results),
        "failing_examples": lambda: latest.failing_examples(latest_results),
        "deviation": lambda: deviation.compute_latest_deviation(runs),
        "latest_run": lambda: latest.latest_run(runs),
    }

    def write_dataset(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        df = compute()
        folder = VersionedFolder(spark, output_folder, f"{name}.parquet")
        folder.replace(df.write.parquet)
        return spark.read.schema(df.schema).parquet(folder.path)

    outputs = run_concurrently(
        spark,
        *(functools.partial(write_dataset, *dataset) for dataset in datasets.items()),
    )
    by_name = dict(zip(datasets, outputs))
    row_counts = [
        by_name[name].selectExpr(f"count(*) AS {alias}")
        for name, alias in _ROW_COUNTS.items()
    ]
    combined = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True),
        row_counts,
        by_name["latest_run"],
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
