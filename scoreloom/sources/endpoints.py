"""Client for sending requests to live agent endpoints."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import schemas
from scoreloom.functions import retries
from scoreloom.operators.agents import with_config
from scoreloom.operators.pacing import Limits
from scoreloom.operators.rowwise import format_error, map_rows
from scoreloom.session import checkpoint

# Takes a URL and the JSON payload to POST; returns the status code and response body.
Transport = Callable[[str, str], tuple[int, str]]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP(S) POST transport. The bearer token is read on the executors, so it never appears in query plans or logs."""

    token_variable: str | None = None
    timeout_s: float = 120.0

    def check(self) -> None:
        """Fail fast if the token is missing, instead of failing on every request."""
        if self.token_variable and not os.environ.get(self.token_variable):
            raise LookupError(f"The executors have no token in {self.token_variable}.")

    def __call__(self, url: str, payload: str) -> tuple[int, str]:
        if not url.startswith(("https://", "http://")):
            raise ValueError(f"Not an HTTP address: {url}")
        request = urllib.request.Request(
            url, payload.encode(), {"Content-Type": "application/json"}
        )
        if self.token_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class EndpointClient:
    """Client that calls endpoints through a transport, subject to `limits`.

    `url_template` provides the URL for agents with none configured; `{endpoint_name}` is substituted.
    """

    transport: Transport = HttpTransport()
    limits: Limits = Limits()
    url_template: str | None = None

    def call(self, requests: DataFrame, configs: DataFrame) -> DataFrame:
        """Send each row's `messages` to its agent and return one `endpoint_calls` row per attempt.

        The result is checkpointed, so downstream actions never call an endpoint again. Requests are only
        duplicated if a task is lost while running.
        """
        check = getattr(self.transport, "check", None)
        return send_requests(
            with_endpoint(requests, configs, self.url_template),
            self._send,
            self.limits,
            check=check,
        )

    def _send(self, request: dict) -> dict:
        """Make a single attempt. If there is no response, the status is null and the body holds the error message."""
        sent_at = datetime.now(UTC)
        start_time = time.perf_counter()
        try:
            if request["endpoint"] is None:
                raise LookupError(
                    f"No endpoint address is known for {request['agent_name']}."
                )
            status, body = self.transport(
                request["endpoint"], json.dumps({"messages": request["messages"] or []})
            )
        except Exception as error:
            status, body = None, format_error(error)
        latency_ms = (time.perf_counter() - start_time) * 1000
        return request | {
            "sent_at": sent_at,
            "status": status,
            "latency_ms": latency_ms,
            "body": body,
        }


def with_endpoint(
    requests: DataFrame, configs: DataFrame, url_template: str | None
) -> DataFrame:
    """Add an `endpoint` column with the URL of each request's agent, or null if it has none."""
    default_url = F.replace(
        F.lit(url_template), F.lit("{endpoint_name}"), F.col("endpoint_name")
    )
    joined_df = with_config(requests, configs, "endpoint_name", "endpoint_url")
    return joined_df.withColumn(
        "endpoint", F.coalesce(F.expr("nullif(endpoint_url, '')"), default_url)
    )


def send_requests(
    requests: DataFrame,
    send: Callable[[dict], dict],
    limits: Limits,
    *extra_cols: str,
    check: Callable[[], None] | None = None,
) -> DataFrame:
    """Send requests with retries and return a checkpointed log of all attempts. `send` also receives `extra_cols`."""
    limits = limits.fitted_to(requests.sparkSession)

    def send_once(request: dict) -> dict:
        result = send(request)
        return result | {
            "retry": retries.should_retry(result["status"], result["body"])
        }

    def send_partition(rows: Iterator[dict]) -> Iterator[dict]:
        if check:
            check()
        return limits.send_all(rows, send_once)

    input_df = requests.select(
        "run_id", "ordinal", "agent_name", "messages", "endpoint", *extra_cols
    )
    attempts_df = map_rows(
        limits.spread(input_df, "run_id", "ordinal"),
        send_partition,
        "run_id string, ordinal bigint, agent_name string, attempt int, sent_at timestamp, "
        f"messages {schemas.MESSAGES}, status int, latency_ms double, body string",
    )
    return checkpoint(
        attempts_df.selectExpr(
            "xxhash64(run_id, ordinal, attempt, sent_at) AS call_id", "*"
        )
    )
