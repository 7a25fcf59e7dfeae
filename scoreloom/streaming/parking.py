"""Buffer traces that arrive before their run or example so they can be retried instead of dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.pairing import EXAMPLE_KEY
from scoreloom.operators.sieve import KeyFilter
from scoreloom.operators.skew import lookup
from scoreloom.schemas import TableSpec
from scoreloom.session import run_concurrently
from scoreloom.sources.tables import Store
from scoreloom.streaming.runner import Pace

# Only a reference is stored. The unredacted text stays in the source and is fetched on demand.
_TRACE_REFERENCE_COLUMNS = ("trace_id", "run_id", "ordinal", "request_time")


def pending_traces_spec(job: str) -> TableSpec:
    """Return the table spec for a job's traces that have no matching run or example yet."""
    return TableSpec(
        f"{job}_parked",
        "trace_id string NOT NULL, run_id string, ordinal bigint, request_time timestamp, month date",
        partition="month",
        dated_by="request_time",
        monthly=True,
        log_key=("trace_id",),
    )


def lookup_runs_and_examples(
    traces: DataFrame, source: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the runs and examples that these traces can be joined to."""
    runs = KeyFilter(traces.select("run_id")).sift(
        source.read("tracking_runs"), "run_id"
    )
    return runs, KeyFilter(runs.select("set_id")).sift(
        source.read("eval_examples"), "set_id"
    )


class PendingTraceStore:
    """Tracks a job's unmatched traces until their run and example are available."""

    def __init__(self, job: str, source: Store, output: Store):
        self.source = source
        self.table = output.table(pending_traces_spec(job)).prepare()

    def arriving(self, config: Pace) -> DataFrame:
        """Return the trace stream. New runs add no rows, but trigger a micro-batch that retries pending traces."""
        new_runs = (
            self.source.table("tracking_runs")
            .read_stream()
            .select("run_id")
            .filter("false")
        )
        traces = self.source.table("traces").read_stream(config.files_per_batch)
        return traces.unionByName(new_runs, allowMissingColumns=True)

    def apply(
        self,
        handler: Callable[[DataFrame, DataFrame, DataFrame], None],
        batch: DataFrame,
        batch_id: int,
    ) -> None:
        """Call `handler` with the batch plus any pending traces that now match, along with their runs and examples.

        Unmatched traces are buffered concurrently. Matched ones are removed last, so an interruption loses no data.
        """
        traces, references = batch, batch.selectExpr(
            *_TRACE_REFERENCE_COLUMNS, "false AS withdrawn"
        )
        has_pending = bool(self.table.partitions())
        if has_pending:
            references = references.unionByName(
                self.table.read().selectExpr(
                    *_TRACE_REFERENCE_COLUMNS, "true AS withdrawn"
                )
            )
        runs, examples = lookup_runs_and_examples(references, self.source)
        with_set_id = references.join(runs.select("run_id", "set_id"), "run_id", "left")
        example_keys = (
            examples.select(*EXAMPLE_KEY).distinct().withColumn("paired", F.lit(True))
        )
        changes = lookup(with_set_id, example_keys, EXAMPLE_KEY).filter(
            "withdrawn = (paired IS NOT NULL)"
        )
        unmatched = changes.filter("NOT withdrawn")
        matched = changes.filter("withdrawn")

        has_matches = (
            has_pending
            and (extent := self.table.extent_of(matched, "request_time")).partitions
        )
        if has_matches:
            source_traces = (
                self.source.table("traces")
                .read_from(min(extent.partitions))
                .filter(extent.covers("request_time"))
            )
            retry_traces = source_traces.join(
                KeyFilter(matched.select("trace_id")).keys, "trace_id", "left_semi"
            )
            traces = batch.unionByName(retry_traces.select(batch.columns))
        run_concurrently(
            self.source.spark,
            lambda: handler(traces, runs, examples),
            lambda: self.table.log_changes(unmatched, batch_id),
        )
        if has_matches:
            self.table.log_changes(matched, batch_id)
