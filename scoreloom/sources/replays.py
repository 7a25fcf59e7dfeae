"""Endpoint and judge clients that replay recorded responses, for dry runs without network access or API costs.

Requests are joined to their responses up front; rate limiting, retries and scoring work as in a live run.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import retries
from scoreloom.operators.pacing import Limits
from scoreloom.operators.scorers import judges
from scoreloom.operators.skew import top_n_per_group, lookup
from scoreloom.sources import endpoints

# There is no live endpoint to overload, so rate limiting and backoff run 1000x faster.
REPLAY_LIMITS = Limits(requests_per_second=2000, backoff_units=0.001)


@dataclass(frozen=True)
class ReplayEndpointClient:
    """Offline `EndpointClient`. Replays the first response per example and attempt, or times out if there is none."""

    replays: DataFrame
    limits: Limits = REPLAY_LIMITS

    def call(self, requests: DataFrame, configs: DataFrame) -> DataFrame:
        """Same as `EndpointClient.call`, but each request must also include its example's `record_id`."""
        eligible_df = self.replays.filter(
            F.col("attempt").between(0, retries.MAX_RETRIES)
        )
        replies_df = (
            top_n_per_group(eligible_df, ["record_id", "attempt"], ["replay_id"])
            .groupBy("record_id")
            .agg(
                F.collect_list(
                    F.struct("attempt", "status", "latency_ms", "body")
                ).alias("replies")
            )
        )
        routed_df = endpoints.with_endpoint(requests, configs, "{endpoint_name}")
        return endpoints.send_requests(
            lookup(routed_df, replies_df, ["record_id"]),
            _replay_call,
            self.limits,
            "replies",
        )


@dataclass(frozen=True)
class ReplayJudgeClient:
    """Offline `JudgeClient`. Replays each judge's first recorded verdict for the same question and answer."""

    replays: DataFrame
    limits: Limits = REPLAY_LIMITS

    def ask(self, requests: DataFrame) -> DataFrame:
        """Same as `JudgeClient.ask`. Each judge is treated as a separate endpoint."""
        join_keys = ["judge", "prompt_key"]
        deduplicated_df = top_n_per_group(self.replays, join_keys, ["replay_id"])
        replies_df = deduplicated_df.select(
            *join_keys, F.struct("verdict", "rationale").alias("reply")
        )
        keyed_df = requests.selectExpr(
            "*",
            "judge AS endpoint",
            r"sha2(concat(coalesce(question, ''), '\n', coalesce(answer, '')), 256) AS prompt_key",
        )
        return judges.run_judge_requests(
            lookup(keyed_df, replies_df, join_keys),
            _replay_verdict,
            self.limits,
            "reply",
        )


def _replay_call(request: dict) -> dict:
    replies = (request["replies"] or []) if request["endpoint"] else []
    timeout_reply = {"status": None, "latency_ms": None, "body": None}
    reply = next(
        (reply for reply in replies if reply["attempt"] == request["attempt"]),
        timeout_reply,
    )
    return request | reply | {"sent_at": datetime.now(UTC)}


def _replay_verdict(request: dict) -> tuple[str, str | None]:
    if not (reply := request["reply"]):
        raise LookupError("No reply is recorded for this question and answer.")
    if reply["verdict"] is None:
        raise RuntimeError(reply["rationale"] or "The judge gave no verdict.")
    return reply["verdict"], reply["rationale"]
