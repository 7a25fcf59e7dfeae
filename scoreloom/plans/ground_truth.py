"""Plans for tool data, evaluation sets and the expected facts of their examples."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scoreloom import schemas
from scoreloom.jobs import eval_sets as set_jobs
from scoreloom.operators import eval_sets, matrix, tool_calls, tool_data
from scoreloom.operators.expectations import with_expectations
from scoreloom.plans.inputs import DEFAULT_AS_OF, read_tool_data
from scoreloom.session import new_work_folder
from scoreloom.sources.files import SetFolder
from scoreloom.sources.tables import Store

_log = logging.getLogger(__name__)


def load_tool_data(spark: SparkSession, folder: str) -> DataFrame:
    """Load weather and travel advice by file, city and month. Log a warning for each unreadable file."""
    files = read_tool_data(Store(spark, folder))
    for unreadable in tool_data.find_unreadable_files(files).toLocalIterator():
        _log.warning(
            "Tool data %s is not a JSON object and gives no cities.",
            unreadable.data_file,
        )
    return tool_data.travel_calendar(files)


def weather_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather tool's response for each recorded tool call."""
    store = Store(spark, folder)
    return tool_calls.weather_replies(
        store.read("traces"), store.read("agent_configs"), read_tool_data(store)
    )


def vacation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vacation tool's response for each recorded tool call."""
    store = Store(spark, folder)
    return tool_calls.vacation_replies(
        store.read("traces"), store.read("agent_configs"), read_tool_data(store)
    )


def eval_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tool-coverage test matrix for every agent."""
    return matrix.build_matrix(Store(spark, folder).read("agent_configs")).drop(
        "prompt"
    )


def materialize_expectations(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the expected facts and keywords for each stored example as of the given date."""
    return _expectations(Store(spark, folder), as_of).select(
        "record_id", "expected_facts", "expected_keywords"
    )


def key_facts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the key facts each stored example's answer must contain, in any wording, as of the given date."""
    return _expectations(Store(spark, folder), as_of).select(
        "record_id", "expected_key_facts"
    )


def category_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count examples by evaluation set and category."""
    return eval_sets.category_histogram(Store(spark, folder).read("eval_examples"))


def tool_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the supported cities and tools that each evaluation set does not cover."""
    store = Store(spark, folder)
    return eval_sets.find_coverage_gaps(
        store.read("eval_examples"), store.read("agent_configs")
    )


def build_eval_set(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build each agent's tool-coverage evaluation set, write it as JSON Lines and read it back."""
    set_folder = SetFolder(spark, new_work_folder(spark, "sets"))
    for category, n_examples in set_jobs.build_sets(
        Store(spark, folder), set_folder, as_of
    ).collect():
        _log.info("Built %d examples of %s.", n_examples, category)
    return set_jobs.extract_examples(set_folder)


def load_eval_set(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load and validate the uploaded evaluation set lines, with ground truth as of the given date."""
    store = Store(spark, folder)
    return set_jobs.load_sets(
        store.read("eval_set_lines"), store, as_of, Store.scratch(spark, "rejected")
    )


def merge_eval_set(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the uploaded lines into a scratch copy of `eval_examples` and return each record with its merge action."""
    store = Store(spark, folder)
    scratch = Store.scratch(spark, "merge").load_from(store, [schemas.EVAL_EXAMPLES])
    return set_jobs.merge_sets(scratch, store.read("eval_set_lines")).select(
        "set_id",
        "ordinal",
        "action",
        "line_no",
        "tags.example_id",
        "spec.category",
        "spec.locations",
        "spec.tool_match_mode",
    )


def _expectations(store: Store, as_of: date) -> DataFrame:
    return with_expectations(
        store.read("eval_examples"),
        store.read("agent_configs"),
        read_tool_data(store),
        as_of,
    )
