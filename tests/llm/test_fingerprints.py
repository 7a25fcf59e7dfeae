"""Test sketch-based set reconciliation against exact paragraph set differences."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from scoreloom.llm import fingerprints
from scoreloom.llm.fingerprints import WIDTH, compare_versions
from tests.llm import brute_force
from tests.llm.corpus import COLLIDING_COLUMNS, EDGE_CASE_TEXTS
from tests.rows import collect_rows


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def pairs(spark, rows):
    return spark.createDataFrame(rows, "text string, new string")


def test_recovers_paragraph_diffs_of_any_size(spark):
    rng = random.Random(1)
    rows = [
        tuple(make_paragraphs(rng.choices(range(2 * n + 1), k=n)) for _ in "ab")
        for n in range(60)
    ]
    rows += [
        (make_paragraphs(range(3000)), make_paragraphs(range(1500, 4000))),
        (make_paragraphs(range(500)), None),
    ]
    rows += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS[2:5]]

    diff_df = compare_versions(pairs(spark, rows), {"change": "new"}).withColumns(
        {
            "gone": fingerprints.paragraphs_by_digest(
                F.col("text"), F.col("change.removed")
            ),
            "come": fingerprints.paragraphs_by_digest(
                F.col("new"), F.col("change.added")
            ),
        }
    )
    results = collect_rows(diff_df)
    for row in results:
        old, new = brute_force.paragraphs(row["text"]), brute_force.paragraphs(
            row["new"]
        )
        assert row["change"]["complete"] and (set(row["gone"]), set(row["come"])) == (
            old - new,
            new - old,
        )
        assert row["change"]["similarity"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["fingerprint"] == row["change"]["fingerprint"]) == (old == new)
    assert len({row["change"]["width"] for row in results}) >= 4
    assert not re.search(
        "Python|Arrow|Exchange", diff_df._jdf.queryExecution().executedPlan().toString()
    )


def test_reconcile_recovers_small_diff_and_flags_large_diff_as_incomplete(spark):
    rows = [
        (make_paragraphs(range(5000)), make_paragraphs(range(2, 5001))),
        (make_paragraphs(range(100)), make_paragraphs(range(100, 200))),
    ]
    fingerprints_df = pairs(spark, rows).select(
        *(
            fingerprints.fingerprint_text(F.col(name))["fingerprint"].alias(name)
            for name in ("text", "new")
        )
    )
    small, large = collect_rows(
        fingerprints_df.withColumn(
            "outcome", fingerprints.reconcile(F.col("text"), F.col("new"))
        )
    )
    assert len(json.loads(small["text"])) == 3 * WIDTH
    assert [len(small["outcome"][field]) for field in ("removed", "added")] == [
        2,
        1,
    ] and small["outcome"]["complete"]
    assert not large["outcome"]["complete"]


def test_ignores_order_duplicates_and_blank_lines_and_preserves_extra_columns(spark):
    df = pairs(spark, [("a\nb\n", " b\r\n\na\na")] * 2).withColumns(
        {name: F.lit(1) for name in [*COLLIDING_COLUMNS, "fingerprint"]}
    )
    first, second = collect_rows(compare_versions(df, {"change": "new"}))
    assert first == second and first["change"]["similarity"] == 1
    assert all(first[name] == 1 for name in COLLIDING_COLUMNS)
    assert compare_versions(pairs(spark, []), {"change": "new"}).isEmpty()
