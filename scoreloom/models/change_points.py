"""Change point detection for each agent's pass rate, using binary segmentation."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.dates import utc_date
from scoreloom.functions.numbers import EPSILON

_SEGMENT_SCHEMA = "agent_name string, first_day date, last_day date, n_days int, n_judged bigint, pass_rate double"


def find_stable_segments(runs: DataFrame, min_gain: float = 1.5) -> DataFrame:
    """Return one row per agent and date range between change points in its pass rate.

    Runs are aggregated by day first, so the size of each pandas group is bounded by the number of days.
    """
    daily_counts = (
        runs.where("status = 'SUCCESS'")
        .groupBy("agent_name", utc_date("started_at").alias("day"))
        .agg(
            F.expr("coalesce(sum(num_passed), 0) AS passed"),
            F.expr(
                "coalesce(sum(num_passed), 0) + coalesce(sum(num_failed), 0) AS judged"
            ),
        )
        .where("judged > 0")
    )

    def segment_history(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        cum_passed, cum_judged = (
            np.concatenate([[0], days[name].cumsum()]) for name in ("passed", "judged")
        )
        starts, ends = np.array(
            list(
                _split_segments(
                    cum_passed.astype(float), cum_judged.astype(float), min_gain
                )
            )
        ).T
        return pd.DataFrame(
            {
                "agent_name": days.agent_name[0],
                "first_day": days.day.to_numpy()[starts],
                "last_day": days.day.to_numpy()[ends - 1],
                "n_days": ends - starts,
                "n_judged": cum_judged[ends] - cum_judged[starts],
                "pass_rate": (cum_passed[ends] - cum_passed[starts])
                / (cum_judged[ends] - cum_judged[starts]),
            }
        )

    return daily_counts.groupBy("agent_name").applyInPandas(
        segment_history, _SEGMENT_SCHEMA
    )


def _split_segments(
    cum_passed: np.ndarray, cum_judged: np.ndarray, min_gain: float
) -> Iterator[tuple[int, int]]:
    """Yield half-open day ranges, splitting until no gain exceeds `min_gain`. Inputs are cumulative sums from 0."""

    def score_segment(start: int | np.ndarray, end: int | np.ndarray) -> np.ndarray:
        return (cum_passed[end] - cum_passed[start]) ** 2 / (
            cum_judged[end] - cum_judged[start]
        )

    pending = [(0, len(cum_judged) - 1)]
    while pending:
        start, end = pending.pop()
        splits = np.arange(start + 1, end)
        gains = (
            score_segment(start, splits)
            + score_segment(splits, end)
            - score_segment(start, end)
        )
        if len(splits) and gains.max() > min_gain + EPSILON:
            first_best_split = splits[np.argmax(gains >= gains.max() - EPSILON)]
            pending += [(start, first_best_split), (first_best_split, end)]
        else:
            yield start, end
