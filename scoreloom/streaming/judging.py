"""Join the stream of judge replies to the stream of traces."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions import verdicts
from scoreloom.functions.dates import period_number
from scoreloom.operators.calls import REQUEST_KEY
from scoreloom.operators.skew import lookup
from scoreloom.schemas import TableSpec
from scoreloom.session import held
from scoreloom.sources.tables import Store
from scoreloom.streaming.runner import Pace, start

DEADLINE_S = 600

# Traces and replies in one table: a trace has a `trace_id`, a reply has a `judge`.
SEEN_EVENTS = TableSpec(
    "seen_judging_events",
    """event_id string NOT NULL, run_id string, ordinal bigint, happened_at timestamp, trace_id string,
    judge string, fails boolean, day date""",
    partition="day",
    dated_by="happened_at",
)
JUDGED_TRACES = TableSpec(
    "judged_traces",
    """trace_id string NOT NULL, n_replies bigint, judges array<string>, any_fail boolean,
    last_reply_at timestamp, day date""",
    partition="day",
    log_key=("trace_id",),
)

_DEADLINE = timedelta(seconds=DEADLINE_S)


def match_judge_replies(
    source: Store, output: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Update `judged_traces` with the judges that returned a verdict within ten minutes of each trace's request.

    Matching uses event time only, so a reply may arrive long before or after its trace.
    """
    seen_events, judged_traces = (
        output.table(spec).prepare() for spec in (SEEN_EVENTS, JUDGED_TRACES)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with held(batch.distinct()) as events:
            extent = seen_events.append_new(events, ["event_id"], "happened_at")
            # A new reply affects traces up to one deadline earlier, and recomputing them requires all their replies.
            days = sorted(
                {
                    day + timedelta(days=offset)
                    for day in extent.partitions
                    for offset in (-1, 0, 1)
                }
            )
            events_in_range = seen_events.read(days).filter(
                extent.covers("happened_at", 2 * _DEADLINE)
            )
            affected = lookup(
                events_in_range,
                events.select(*REQUEST_KEY).distinct(),
                REQUEST_KEY,
                "left_semi",
            )
            bucket = period_number("happened_at", DEADLINE_S)
            buckets = events.select(
                *REQUEST_KEY, F.explode(F.array(bucket - 1, bucket)).alias("slot")
            ).distinct()
            traces = affected.filter("trace_id IS NOT NULL").filter(
                extent.covers("happened_at", _DEADLINE)
            )
            traces = lookup(
                traces.withColumn("slot", bucket),
                buckets,
                [*REQUEST_KEY, "slot"],
                "left_semi",
            )
            judged_traces.log_changes(
                join_replies_within_deadline(
                    traces, affected.filter("judge IS NOT NULL")
                ),
                batch_id,
            )

    return start(
        "match_judge_replies",
        _read_event_stream(source, pace),
        process_batch,
        output,
        pace,
        [judged_traces],
    )


def join_replies_within_deadline(traces: DataFrame, replies: DataFrame) -> DataFrame:
    """Aggregate the replies within the deadline into one `judged_traces` row per trace.

    An on-time reply falls in the trace's ten-minute time bucket or the next one. Adding the bucket to the
    join key avoids comparing a trace with every reply when a request key repeats many times.
    """
    bucket = period_number("happened_at", DEADLINE_S)
    bucketed_traces = traces.select(
        "trace_id",
        "day",
        *REQUEST_KEY,
        "happened_at",
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
    )
    bucketed_replies = replies.select(
        *REQUEST_KEY,
        bucket.alias("slot"),
        F.expr("struct(happened_at, judge, fails) AS reply"),
    )
    within_deadline = f"reply.happened_at BETWEEN happened_at AND happened_at + INTERVAL {DEADLINE_S} SECONDS"
    return (
        bucketed_traces.join(bucketed_replies, [*REQUEST_KEY, "slot"], "left")
        .withColumn("reply", F.expr(f"IF({within_deadline}, reply, NULL)"))
        .groupBy("trace_id", "day")
        .agg(
            F.expr("count(reply) AS n_replies"),
            F.expr("sort_array(collect_set(reply.judge)) AS judges"),
            F.expr("count_if(reply.fails) > 0 AS any_fail"),
            F.expr("max(reply.happened_at) AS last_reply_at"),
        )
    )


def _read_event_stream(source: Store, config: Pace) -> DataFrame:
    traces, replies = (
        source.table(name).read_stream(config.files_per_batch)
        for name in ("traces", "judge_replies")
    )
    trace_events = traces.filter(
        "run_id IS NOT NULL AND ordinal IS NOT NULL"
    ).selectExpr(
        "concat('trace/', trace_id) AS event_id",
        *REQUEST_KEY,
        "request_time AS happened_at",
        "trace_id",
    )
    reply_events = replies.filter("verdict IS NOT NULL").select(
        F.expr("concat('reply/', reply_id) AS event_id"),
        *REQUEST_KEY,
        F.expr("replied_at AS happened_at"),
        "judge",
        (~verdicts.passed(F.col("verdict"))).alias("fails"),
    )
    return trace_events.unionByName(reply_events, allowMissingColumns=True)
