"""Quarantine invalid rows with a rejection reason, so that one bad row never fails a whole job."""

from pyspark.sql import DataFrame

from scoreloom.schemas import QUARANTINE
from scoreloom.sources.tables import Store, Table


class Quarantine:
    """Writer for a store's quarantine table."""

    def __init__(self, store: Store):
        self._table = store.table(QUARANTINE).prepare()

    def add(self, entries: DataFrame) -> None:
        """Append entries built by this module's functions, skipping duplicates."""
        self._table.append_new(entries, ["table_name", "row_key"])


def incomplete_scores(scores: DataFrame, table: Table) -> DataFrame:
    """Build quarantine entries for score rows with a null in a column that `table` requires."""
    invalid_scores = scores.withColumn("lacks", table.missing_required()).filter(
        "lacks IS NOT NULL"
    )
    return invalid_scores.selectExpr(
        f"'{table.spec.name}' AS table_name",
        "concat_ws('/', run_id, trace_id, position) AS row_key",
        "concat(lacks, ' is null') AS reason",
        "to_json(struct(run_id, trace_id, example_id, scorer_name, value, rationale)) AS record",
        "started_at AS dated",
    )


def unpaired_traces(traces: DataFrame, matched_traces: DataFrame) -> DataFrame:
    """Quarantine entries for the traces that found no run or example. Their unredacted text is not copied."""
    return traces.join(
        matched_traces.select("trace_id"), "trace_id", "left_anti"
    ).selectExpr(
        "'traces' AS table_name",
        "trace_id AS row_key",
        "'no run or example' AS reason",
        "to_json(struct(trace_id, run_id, ordinal, agent_name)) AS record",
        "request_time AS dated",
    )
