"""Select a small set of examples that covers most of each agent's failing runs, using greedy set cover."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.skew import top_n_per_group, lookup
from scoreloom.session import checkpoint


def select_smoke_sets(results: DataFrame, max_examples: int = 10) -> DataFrame:
    """Select up to `max_examples` per agent, each time taking the example that fails in the most uncovered runs.

    All agents are processed together, with one distributed aggregation per iteration.
    """
    failures = (
        results.filter("NOT overall_pass")
        .select("agent_name", "run_id", "example_id")
        .distinct()
    )
    n_covered = F.sum("new_runs").over(
        Window.partitionBy("agent_name").orderBy("pick_no")
    )
    return (
        _greedy_max_coverage(failures, max_examples)
        .withColumn("caught_share", n_covered / F.col("n_runs"))
        .drop("n_runs")
    )


def _greedy_max_coverage(failures: DataFrame, max_examples: int) -> DataFrame:
    uncovered = checkpoint(failures)
    failing_run_counts = uncovered.groupBy("agent_name").agg(
        F.count_distinct("run_id").alias("n_runs")
    )
    selections = []
    for pick_no in range(1, max_examples + 1):
        coverage_gains = uncovered.groupBy("agent_name", "example_id").agg(
            F.expr("count(*) AS new_runs")
        )
        best_examples = checkpoint(
            top_n_per_group(
                coverage_gains, ["agent_name"], [F.desc("new_runs"), "example_id"]
            )
        )
        selections.append(best_examples.withColumn("pick_no", F.lit(pick_no)))
        if pick_no == max_examples or best_examples.isEmpty():
            break
        covered = lookup(
            uncovered, best_examples, ["agent_name", "example_id"], "left_semi"
        )
        uncovered = checkpoint(
            lookup(uncovered, covered, ["agent_name", "run_id"], "left_anti")
        )
    return functools.reduce(DataFrame.unionByName, selections).join(
        failing_run_counts, "agent_name"
    )
