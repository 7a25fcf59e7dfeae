"""Rate agent ability and example difficulty on a common scale, using a Rasch model with standard normal priors.

The model is fitted by vector-free L-BFGS (Chen, Wang and Zhou, 2014). Each rating is a row that also holds its
component of the optimiser's history. Each iteration joins the ratings to the verdict counts and sums the gradient per
row. Only a few hundred dot products reach the driver, regardless of the number of agents and examples. All joins are
therefore shuffle joins: a broadcast would collect the ratings or verdict counts to the driver on every iteration.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.session import stored

# With these priors, the maximum absolute gradient is an upper bound on the error of every rating.
_TOLERANCE = 2e-3
_LBFGS_HISTORY_SIZE = 8
# Basis vectors for the next step: previous steps, then the gradient and its differences divided by the curvature.
_DIRECTIONS = "concat(steps, transform(array_prepend(drops, gradient), slope -> slope / curvature))"

_log = logging.getLogger(__name__)


def rate_agents_and_examples(
    results: DataFrame, max_iterations: int = 1000
) -> DataFrame:
    """Return one row per agent and per example that has verdicts; `odds` is exp(ability) or exp(difficulty)."""
    verdict_counts = stored(_aggregate_verdicts(results), "tallies")
    node_counts = (
        verdict_counts.selectExpr(
            "explode(array(agent, example)) AS node", "tries", "passes"
        )
        .groupBy("node")
        .agg(F.expr("sum(tries) AS n_observations"), F.expr("sum(passes) AS n_passed"))
    )
    empty_array = "CAST(array() AS array<double>)"
    ratings = node_counts.selectExpr(
        "node",
        "0D AS rating",
        "0D AS gradient",
        f"{empty_array} AS steps",
        f"{empty_array} AS drops",
    )
    for iteration in range(max_iterations):
        ratings = stored(_update_gradients(ratings, verdict_counts), "ratings")
        history_size = min(iteration, _LBFGS_HISTORY_SIZE)
        max_gradient, products = _dot_products(ratings, history_size)
        if max_gradient < _TOLERANCE:
            _log.info("Ratings converged after %d passes.", iteration + 1)
            return node_counts.join(ratings.hint("merge"), "node").selectExpr(
                "substring_index(node, ':', 1) AS kind",
                "substring(node, instr(node, ':') + 1) AS name",
                "n_observations",
                "n_passed",
                "exp(rating) AS odds",
            )
        ratings = ratings.withColumn(
            "step", _lbfgs_step(products, history_size)
        ).selectExpr(
            "node",
            "rating + step AS rating",
            "gradient",
            f"slice(array_prepend(steps, step), 1, {_LBFGS_HISTORY_SIZE}) AS steps",
            "drops",
        )
    raise RuntimeError(f"Ratings did not converge in {max_iterations} passes.")


def _aggregate_verdicts(results: DataFrame) -> DataFrame:
    return (
        results.filter("overall_pass IS NOT NULL")
        .groupBy("run_id", "agent_name", "example_id")
        .agg(F.expr("min(overall_pass) AS passed"))
        .groupBy(
            F.expr("'agent:' || agent_name AS agent"),
            F.expr("'example:' || example_id AS example"),
        )
        .agg(F.expr("count(*) AS tries"), F.expr("count_if(passed) AS passes"))
    )


def _update_gradients(ratings: DataFrame, verdict_counts: DataFrame) -> DataFrame:
    """Recompute each row's gradient and curvature, and prepend the gradient difference (old minus new) to `drops`."""
    derivatives = (
        verdict_counts.join(
            ratings.selectExpr("node AS agent", "rating AS ability").hint("merge"),
            "agent",
        )
        .join(
            ratings.selectExpr("node AS example", "rating AS difficulty").hint("merge"),
            "example",
        )
        .selectExpr(
            "tries",
            "passes",
            "1 / (1 + exp(difficulty - ability)) AS chance",
            "stack(2, agent, 1, example, -1) AS (node, side)",
        )
        .groupBy("node")
        .agg(
            F.expr("sum(side * (passes - tries * chance)) AS pull"),
            F.expr("sum(tries * chance * (1 - chance)) AS weight"),
        )
    )
    return ratings.join(derivatives.hint("merge"), "node").selectExpr(
        "node",
        "rating",
        "steps",
        "slice(array_prepend(drops, gradient - (pull - rating)), 1, size(steps)) AS drops",
        "pull - rating AS gradient",
        "1 + weight AS curvature",
    )


def _dot_products(ratings: DataFrame, history_size: int) -> tuple[float, np.ndarray]:
    """Return the max absolute gradient and the dot products of `_DIRECTIONS` with the gradient and its differences."""
    products = ratings.selectExpr(
        "gradient",
        f"""posexplode(flatten(transform({_DIRECTIONS},
            direction -> transform(array_prepend(drops, gradient), slope -> direction * slope))))""",
    )
    rows = (
        products.groupBy("pos")
        .agg(F.expr("sum(col)"), F.expr("max(abs(gradient))"))
        .collect()
    )
    sums = np.array([total for _, total, _ in sorted(rows)]).reshape(
        -1, history_size + 1
    )
    return max((max_gradient for *_, max_gradient in rows), default=0.0), sums


def _lbfgs_step(products: np.ndarray, history_size: int) -> Column:
    """Compute the step by L-BFGS two-loop recursion on coefficients instead of vectors, clipped to [-2, 2]."""
    gradient_coeffs = np.append(1.0, np.zeros(history_size))
    for i in range(history_size):
        gradient_coeffs[i + 1] = -products[i] @ gradient_coeffs / products[i, i + 1]
    # Halve the first step to avoid overshooting: an agent and its example would each correct the full residual.
    step_coeffs = np.append(
        np.zeros(history_size), gradient_coeffs if history_size else gradient_coeffs / 2
    )
    for i in reversed(range(history_size)):
        step_coeffs[i] = (
            -gradient_coeffs[i + 1]
            - step_coeffs @ products[:, i + 1] / products[i, i + 1]
        )
    coeffs_sql = ", ".join(f"{coeff!r}D" for coeff in step_coeffs.tolist())
    terms_sql = f"zip_with({_DIRECTIONS}, array({coeffs_sql}), (direction, share) -> direction * share)"
    return F.expr(
        f"least(greatest(aggregate({terms_sql}, 0D, (total, part) -> total + part), -2), 2)"
    )
