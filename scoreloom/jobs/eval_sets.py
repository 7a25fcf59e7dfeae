"""Build, load and merge evaluation sets."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import schemas
from scoreloom.operators import eval_sets
from scoreloom.operators.expectations import EXPECTATION_COLUMNS, with_expectations
from scoreloom.operators.matrix import SPEC_FIELDS, build_matrix
from scoreloom.operators.tool_data import parse_files
from scoreloom.session import checkpoint
from scoreloom.sources.files import SetFolder
from scoreloom.sources.tables import Store

_RECORD_SCHEMA = (
    f"ordinal bigint, inputs struct<messages: {schemas.MESSAGES}>, tags {schemas.TAGS}, "
    f"expectations struct<{', '.join(f'{name}: array<string>' for name in EXPECTATION_COLUMNS)}>"
)

_log = logging.getLogger(__name__)


def build_sets(
    store: Store, output: SetFolder, as_of: date, agent: str | None = None
) -> DataFrame:
    """Write the tool-coverage set for one agent or all agents, and return the example count per category."""
    configs = store.read("agent_configs")
    matrix = build_matrix(
        configs if agent is None else configs.filter(F.col("agent_name") == agent)
    )
    if agent is not None and matrix.isEmpty():
        raise LookupError(
            f"{agent} has no settings, or no supported locations in them."
        )
    examples = with_expectations(
        matrix.withColumn("spec", F.struct(*SPEC_FIELDS)),
        configs,
        parse_files(store.read("tool_data")),
        as_of,
    )
    output.write(examples.select("agent_name", "ordinal", *eval_sets.record_columns()))
    return (
        matrix.groupBy("category")
        .agg(F.expr("count(*) AS n_examples"))
        .orderBy("category")
    )


def extract_examples(set_folder: SetFolder) -> DataFrame:
    """Read the prompts and expectations from the evaluation set files."""
    return set_folder.read_records(_RECORD_SCHEMA).selectExpr(
        "agent_name",
        "ordinal",
        "tags.example_id",
        "get(inputs.messages, 0).content AS prompt",
        "expectations.*",
    )


def load_lines(lines: DataFrame, quarantine: Store | None) -> DataFrame:
    """Parse uploaded lines and assign ordinals.

    Invalid lines stay in the result. If `quarantine` is given, they are also appended to its `rejected_lines` table.
    """
    parsed = checkpoint(eval_sets.parse_lines(lines))
    if quarantine:
        rejected_table = quarantine.table(schemas.REJECTED_LINES).prepare()
        rejected_table.append_new(
            parsed.filter("reason IS NOT NULL"), ["set_id", "line_no", "raw_line"]
        )
    return eval_sets.with_ordinals(parsed)


def load_sets(
    lines: DataFrame, store: Store, as_of: date, quarantine: Store | None
) -> DataFrame:
    """Return one row per non-blank uploaded line, adding the ground truth for the `as_of` date to valid lines."""
    enriched = with_expectations(
        load_lines(lines, quarantine),
        store.read("agent_configs"),
        parse_files(store.read("tool_data")),
        as_of,
    )
    return enriched.selectExpr(
        "set_id",
        "line_no",
        "reason IS NULL AS valid",
        "ordinal",
        "coalesce(tags.example_id, concat('row_', ordinal)) AS example_id",
        "spec.category",
        "array_size(messages) AS n_messages",
        *(
            f"IF(reason IS NULL, {name}, NULL) AS {name}"
            for name in EXPECTATION_COLUMNS
        ),
    )


def merge_sets(store: Store, lines: DataFrame) -> DataFrame:
    """Merge uploaded lines into `eval_examples` and return all of its records with their merge `action`.

    Only buckets that contain an uploaded set are read in full and rewritten.
    """
    table = store.table(schemas.EVAL_EXAMPLES).prepare()
    parsed = checkpoint(eval_sets.parse_lines(lines).drop("raw_line"))
    buckets = table.partitions_of(parsed)
    existing = table.read()
    max_record_id = existing.agg(F.max("record_id")).first()[0] or 0
    affected = existing.filter(table.falls_on(buckets)).drop(table.spec.partition)
    merged = checkpoint(eval_sets.merge(affected, parsed, max_record_id))
    if buckets:
        table.overwrite(merged, buckets)
    records = table.read()
    _log.info("%s now holds %d records.", table.path, records.count())
    unchanged = (
        records.filter(~table.falls_on(buckets))
        .drop(table.spec.partition)
        .withColumn("action", F.lit("kept"))
    )
    return merged.unionByName(unchanged, allowMissingColumns=True)
