"""Join recorded answers to their evaluation examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import messages
from scoreloom.functions.dates import utc_date
from scoreloom.operators.secrets import redact
from scoreloom.operators.skew import GroupOrdering, top_n_per_group, lookup

EXAMPLE_KEY = ("set_id", "ordinal")

# Spark pushes a per-group top-n limit ahead of the shuffle only when n is below this threshold.
_MAX_PUSHDOWN_LIMIT = 1000


def join_examples(
    answers: DataFrame, runs: DataFrame, examples: DataFrame
) -> DataFrame:
    """Join answers to examples on the run's `set_id` and the answer's `ordinal`, dropping unmatched answers.

    In the output, `agent_name` is the run's agent, `answer_agent` is the answer's agent (used for pricing),
    and `example_agent` is the example's agent (used for tool data).
    """
    run_metadata = runs.select(
        "run_id",
        "agent_name",
        "set_id",
        "started_at",
        utc_date("started_at").alias("run_date"),
        F.expr("coalesce(finished_at, started_at) AS created_at"),
    )
    run_answers = answers.withColumnRenamed("agent_name", "answer_agent").join(
        run_metadata, "run_id"
    )
    return lookup(run_answers, _prepare_examples(examples), EXAMPLE_KEY, "inner")


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by `EXAMPLE_KEY`, keeping the oldest record (lowest `record_id`)."""
    return top_n_per_group(examples, EXAMPLE_KEY, ["record_id"])


def limit_examples_per_set(examples: DataFrame, limit: int) -> DataFrame:
    """Return the examples with the `limit` lowest ordinals in each set. A limit of 0 keeps all examples."""
    if limit < 0:
        raise ValueError("The row limit must not be negative.")
    if limit == 0:
        return examples
    keys = examples.select(*EXAMPLE_KEY).distinct()
    if limit < _MAX_PUSHDOWN_LIMIT:
        selected_keys = top_n_per_group(keys, ["set_id"], ["ordinal"], limit)
    else:
        selected_keys = (
            GroupOrdering(["set_id"], ["ordinal"], examples)
            .numbered(keys)
            .filter(f"position <= {limit}")
        )
    return lookup(examples, selected_keys, EXAMPLE_KEY, "left_semi")


def _prepare_examples(examples: DataFrame) -> DataFrame:
    """Select the example columns to join to answers. The request is redacted here, once per example."""
    projected = deduplicate_examples(examples).select(
        *EXAMPLE_KEY,
        "record_id",
        "messages",
        "spec",
        "tags.category",
        "spec.expected_behavior",
        F.expr("agent_name AS example_agent"),
        F.expr("coalesce(tags.example_id, concat('row_', ordinal)) AS example_id"),
        messages.last_user_message("messages").alias("question"),
        messages.last_message_content("messages").alias("request"),
    )
    return redact(projected, "request")
