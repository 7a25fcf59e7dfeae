"""Shared plan inputs: readers for recorded answers at each processing stage, and default dates."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.expectations import with_run_expectations
from scoreloom.operators.pairing import join_examples
from scoreloom.operators.payloads import (
    decode,
    deduplicate_traces,
    trace_keys,
    with_payloads,
)
from scoreloom.operators.tool_data import parse_files
from scoreloom.sources.tables import Store

# For reproducibility, plans never read the system clock. Each takes its date as an optional argument.
DEFAULT_AS_OF = date(2026, 1, 15)
DEFAULT_TEST_FROM = datetime(2026, 1, 1, tzinfo=UTC)
DEFAULT_JOB_TIME = datetime(2026, 2, 10, tzinfo=UTC)


def read_tool_data(store: Store) -> DataFrame:
    """Read and parse the tool data."""
    return parse_files(store.read("tool_data"))


def read_replies_without_rationales(store: Store) -> DataFrame:
    """Read judge replies with `rationale` set to null, since that column accounts for most of the table's size."""
    return store.read("judge_replies").withColumn(
        "rationale", F.lit(None).cast("string")
    )


def read_decoded_traces(store: Store) -> DataFrame:
    """Read all traces, including duplicates, and decode their payloads."""
    return decode(store.read("traces"))


def paired(store: Store, traces: DataFrame) -> DataFrame:
    """Join the given traces to their runs and examples in the store."""
    return join_examples(
        traces, store.read("tracking_runs"), store.read("eval_examples")
    )


def read_matched_traces(store: Store) -> DataFrame:
    """Read the deduplicated traces that match a run and an example."""
    return paired(store, deduplicate_traces(store.read("traces")))


def read_keys_with_expectations(store: Store) -> DataFrame:
    """Read the keys of matched traces, with ground truth as of each run date."""
    keys = paired(store, trace_keys(store.read("traces")))
    return with_run_expectations(
        keys, store.read("agent_configs"), read_tool_data(store)
    )


def read_answers_with_expectations(store: Store) -> DataFrame:
    """Read matched traces with their decoded payloads and ground truth."""
    return with_payloads(read_keys_with_expectations(store), store.read("traces"))
