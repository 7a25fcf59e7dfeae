"""Monitor the stream of endpoint calls for rate limiting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.dates import period_number
from scoreloom.functions.retries import is_retryable
from scoreloom.operators.skew import lookup
from scoreloom.schemas import TableSpec
from scoreloom.session import held
from scoreloom.sources.tables import Store
from scoreloom.streaming.runner import Pace, start

WINDOW_S = 600
MIN_CALLS_FOR_ALERT = 10

_WINDOW_KEY = ("agent_name", "window_start")

SEEN_CALLS = TableSpec(
    "seen_calls",
    "call_id bigint NOT NULL, agent_name string, window_start timestamp, ok boolean, retryable boolean, day date",
    partition="day",
    dated_by="window_start",
)
THROTTLING = TableSpec(
    "throttling",
    """agent_name string NOT NULL, window_start timestamp NOT NULL, n_calls bigint, n_ok bigint,
    n_retryable bigint, alert boolean, day date""",
    partition="day",
    dated_by="window_start",
    log_key=_WINDOW_KEY,
)


def watch_throttling(
    source: Store, output: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert call counts per agent and ten-minute window into `throttling`.

    A window raises an alert if it has at least `MIN_CALLS_FOR_ALERT` calls and half or more are retryable errors.
    """
    seen_calls, throttling = (
        output.table(spec).prepare() for spec in (SEEN_CALLS, THROTTLING)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with held(batch.distinct()) as calls:
            extent = seen_calls.append_new(calls, ["call_id"], "window_start")
            counts = _count_calls_per_window(
                seen_calls.read(extent.partitions).filter(extent.covers("window_start"))
            )
            throttling.log_changes(
                lookup(
                    counts,
                    calls.select(*_WINDOW_KEY).distinct(),
                    _WINDOW_KEY,
                    "left_semi",
                ),
                batch_id,
            )

    stream_df = (
        source.table("endpoint_calls")
        .read_stream(pace.files_per_batch)
        .select(
            "call_id",
            "agent_name",
            F.timestamp_seconds(period_number("sent_at", WINDOW_S) * WINDOW_S).alias(
                "window_start"
            ),
            F.expr("status < 400 AS ok"),
            is_retryable().alias("retryable"),
        )
    )
    return start(
        "watch_throttling", stream_df, process_batch, output, pace, [throttling]
    )


def _count_calls_per_window(calls: DataFrame) -> DataFrame:
    return (
        calls.groupBy(*_WINDOW_KEY)
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("count_if(ok) AS n_ok"),
            F.expr("count_if(retryable) AS n_retryable"),
        )
        .withColumn(
            "alert",
            F.expr(f"n_calls >= {MIN_CALLS_FOR_ALERT} AND 2 * n_retryable >= n_calls"),
        )
    )
