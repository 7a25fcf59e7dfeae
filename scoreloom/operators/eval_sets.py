"""Evaluation sets: validating uploaded lines, upserting them into the set table, and reporting coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom import schemas
from scoreloom.functions import json_values
from scoreloom.functions.json_values import at
from scoreloom.functions.text import is_blank, location_key
from scoreloom.names import ANSWER
from scoreloom.operators.agents import with_config
from scoreloom.operators.expectations import EXPECTATION_COLUMNS
from scoreloom.operators.matrix import SPEC_FIELDS
from scoreloom.operators.skew import GroupOrdering, top_n_per_group, lookup

_REQUEST_JOIN_KEYS = ("set_id", "request_key")


def record_columns() -> list[Column]:
    """Build the `inputs`, `expectations` and `tags` columns of a set file record from a matrix row with expectations."""
    return [
        F.expr(
            "struct(array(struct('user' AS role, prompt AS content)) AS messages) AS inputs"
        ),
        F.struct(
            F.expr("spec AS expectation_spec"), *EXPECTATION_COLUMNS, *SPEC_FIELDS
        ).alias("expectations"),
        F.expr("struct(example_id, category, tool_combo) AS tags"),
    ]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into `messages`, `spec` and `tags`, or set a rejection `reason` if invalid.

    Facts stored in a line are ignored because they may be stale.
    """
    rejection_reason = F.expr(f"""CASE
            WHEN document IS NULL THEN 'the line is not valid JSON'
            WHEN messages IS NULL OR exists(messages, message -> message IS NULL)
                THEN 'inputs.messages is not a list of objects'
            WHEN schema_of_variant({at("expectations.expectation_spec.category")}) IS DISTINCT FROM 'STRING'
                THEN 'expectations.expectation_spec has no category'
        END""")
    field_exprs = {
        "messages": "messages",
        "spec": at("expectations.expectation_spec", schemas.SPEC),
        "tags": at("tags", schemas.TAGS),
    }
    return (
        json_values.with_parsed_json(
            lines.filter(~is_blank(F.col("raw_line"))), "raw_line"
        )
        .withColumn("messages", F.expr(at("inputs.messages", schemas.MESSAGES)))
        .withColumn("reason", rejection_reason)
        .withColumns(
            {
                name: F.expr(f"IF(reason IS NULL, {expr}, NULL)")
                for name, expr in field_exprs.items()
            }
        )
        .drop("document")
    )


def with_ordinals(parsed: DataFrame) -> DataFrame:
    """Add a zero-based `ordinal` to the valid lines of each set; rejected lines get null."""
    is_valid = F.expr("CAST(reason IS NULL AS int)")
    numbered = GroupOrdering(["set_id"], ["line_no"]).running_total(
        parsed, is_valid, "ordinal"
    )
    return numbered.withColumn(
        "ordinal", F.expr("IF(reason IS NULL, ordinal - 1, NULL)")
    )


def merge(examples: DataFrame, parsed: DataFrame, last_id: int) -> DataFrame:
    """Upsert parsed lines into the set table and return every record with its `action` and `line_no`.

    Lines are deduplicated by set and messages, keeping the last, and update the spec of records that match
    on the same key. Unmatched lines are appended to their set as new records,
    with ids greater than `last_id`.
    """
    target = examples.withColumn("request_key", _request_key())
    source = top_n_per_group(
        parsed.filter("reason IS NULL").withColumn("request_key", _request_key()),
        _REQUEST_JOIN_KEYS,
        [F.desc("line_no")],
    )
    updates = source.selectExpr(*_REQUEST_JOIN_KEYS, "line_no", "spec AS new_spec")
    updated_target = lookup(target, updates, _REQUEST_JOIN_KEYS).withColumns(
        {
            "spec": F.coalesce("new_spec", "spec"),
            "action": F.expr("IF(line_no IS NULL, 'kept', 'updated')"),
        }
    )

    unmatched = lookup(
        source,
        target.select(*_REQUEST_JOIN_KEYS).distinct(),
        _REQUEST_JOIN_KEYS,
        "left_anti",
    )
    unmatched = GroupOrdering(["set_id"], ["line_no"], parsed).numbered(
        unmatched, "place_in_set"
    )
    unmatched = GroupOrdering([], ["set_id", "line_no"], parsed).numbered(
        unmatched, "place_overall"
    )
    max_ordinals = examples.groupBy("set_id").agg(
        F.max("ordinal").alias("last_ordinal")
    )
    inserts = lookup(unmatched, max_ordinals, ["set_id"]).withColumns(
        {
            "record_id": F.col("place_overall") + last_id,
            "ordinal": F.expr("coalesce(last_ordinal, -1) + place_in_set"),
            "tags": F.lit(None).cast(schemas.TAGS),
            "action": F.lit("inserted"),
        }
    )
    columns = [*examples.columns, "action", "line_no"]
    return updated_target.select(columns).unionByName(inserts.select(columns))


def category_histogram(examples: DataFrame) -> DataFrame:
    """Count examples per set and tagged category, with each category's share of its set."""
    counts = examples.groupBy("set_id", "tags.category").agg(
        F.expr("count(*) AS n_examples")
    )
    set_sizes = counts.groupBy("set_id").agg(F.expr("sum(n_examples) AS set_size"))
    return lookup(counts, set_sizes, ["set_id"], "inner").selectExpr(
        "set_id", "category", "n_examples", "n_examples / set_size AS share"
    )


def find_coverage_gaps(examples: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each set's (supported city, tool) pairs not covered by any example that expects an answer."""
    join_keys = ["set_id", "agent_name", "location"]
    sets = examples.select("set_id", "agent_name").distinct()
    supported = with_config(sets, configs, "supported_locations", "tools").withColumn(
        "location", _explode_locations("supported_locations")
    )
    # Collect only the agent's own tools, so that `collect_set` is bounded by its configured tool list.
    covered = (
        with_config(
            examples.filter(
                f"coalesce(spec.expected_behavior, '{ANSWER}') = '{ANSWER}'"
            ),
            configs,
            "tools",
        )
        .withColumn("location", _explode_locations("spec.locations"))
        .withColumn(
            "tool", F.expr("explode_outer(array_intersect(spec.expected_tools, tools))")
        )
        .groupBy(join_keys)
        .agg(F.collect_set("tool").alias("covered"))
    )
    return supported.join(covered, join_keys, "left").selectExpr(
        *join_keys,
        "explode(array_except(array_compact(tools), coalesce(covered, array()))) AS tool",
        "covered IS NOT NULL AS location_tested",
    )


def _explode_locations(column_name: str) -> Column:
    return F.explode(
        F.array_distinct(F.transform(F.array_compact(column_name), location_key))
    )


def _request_key() -> Column:
    """Hash the ordered roles and contents into a join key, so that joins need not sort whole conversations."""
    return F.expr(
        "sha2(to_json(transform(messages, m -> array(m.role, m.content))), 256)"
    )
