"""Estimate each quality scorer's reliability from inter-scorer agreement alone (Dawid and Skene, 1979)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.verdicts import stored_verdict
from scoreloom.operators.monitoring.examples import CASE

VOTERS = (
    "tool_fact_coverage",
    "correctness",
    "relevance_to_query",
    "tool_usage_validator",
)

# Each voter passes, fails or abstains, so this limit caps the number of vote patterns at 3^12.
_MAX_VOTERS = 12


@dataclass(frozen=True)
class Consensus:
    """Fitted model: the prior P(bad answer) and each voter's sensitivity P(fail|bad) and specificity P(pass|good)."""

    voters: Sequence[str]
    n_votes: Sequence[int]
    prior: float
    sensitivity: Sequence[float]
    specificity: Sequence[float]

    def case_probabilities(self, votes: DataFrame) -> DataFrame:
        """Return the posterior probability `p_bad` that each case is bad, given its votes."""
        joint_bad = F.lit(self.prior)
        joint_good = F.lit(1 - self.prior)
        for voter, sensitivity, specificity in zip(
            self.voters, self.sensitivity, self.specificity
        ):
            passed = F.col(voter)
            joint_bad *= (
                F.when(passed, 1 - sensitivity)
                .when(~passed, sensitivity)
                .otherwise(1.0)
            )
            joint_good *= (
                F.when(passed, specificity)
                .when(~passed, 1 - specificity)
                .otherwise(1.0)
            )
        return votes.select(
            *CASE, (joint_bad / (joint_bad + joint_good)).alias("p_bad")
        )

    def reliability(self, spark: SparkSession) -> DataFrame:
        """Return one row of reliability metrics per voter with at least one vote."""
        columns = {
            "scorer_name": self.voters,
            "n_votes": self.n_votes,
            "sensitivity": self.sensitivity,
            "specificity": self.specificity,
        }
        return (
            spark.createDataFrame(pa.table(columns))
            .filter("n_votes > 0")
            .withColumn("prior", F.lit(self.prior))
        )


def get_case_votes(scores: DataFrame, voters: Sequence[str] = VOTERS) -> DataFrame:
    """Pivot scores to one row per case with at least one vote, and one boolean column per voter (true for a pass)."""
    return (
        scores.filter(
            F.col("scorer_name").isin(*voters) & F.col("pass_fail").isin("pass", "fail")
        )
        .groupBy(*CASE)
        .agg(
            *(
                F.min(F.when(F.col("scorer_name") == voter, stored_verdict())).alias(
                    voter
                )
                for voter in voters
            )
        )
    )


def fit(
    votes: DataFrame, voters: Sequence[str] = VOTERS, iterations: int = 10
) -> Consensus:
    """Fit the model by expectation maximisation, initialised with each case's fraction of failing votes.

    Cases with identical votes always share a posterior, so a single aggregation counts the cases per vote pattern and
    the iterations run on those counts: at most 80 rows for four voters.
    """
    if len(voters) > _MAX_VOTERS or iterations < 1:
        raise ValueError(
            f"Consensus needs at most {_MAX_VOTERS} voters and at least one iteration."
        )
    patterns = votes.groupBy(*voters).count().collect()
    case_counts = np.array([pattern["count"] for pattern in patterns], dtype=int)
    vote_matrix = np.array([pattern[:-1] for pattern in patterns], dtype=float).reshape(
        -1, len(voters)
    )
    fails, passes = vote_matrix == 0, vote_matrix == 1
    voted = fails | passes

    p_bad = fails.sum(axis=1) / voted.sum(axis=1)
    for _ in range(iterations):
        expected_bad = case_counts * p_bad
        expected_good = case_counts * (1 - p_bad)
        prior = expected_bad.sum() / max(case_counts.sum(), 1)
        sensitivity = (1 + expected_bad @ fails) / (2 + expected_bad @ voted)
        specificity = (1 + expected_good @ passes) / (2 + expected_good @ voted)
        joint_bad = prior * np.prod(
            sensitivity**fails * (1 - sensitivity) ** passes, axis=1
        )
        joint_good = (1 - prior) * np.prod(
            (1 - specificity) ** fails * specificity**passes, axis=1
        )
        p_bad = joint_bad / (joint_bad + joint_good)
    return Consensus(
        voters,
        (case_counts @ voted).tolist(),
        float(prior),
        sensitivity.tolist(),
        specificity.tolist(),
    )
