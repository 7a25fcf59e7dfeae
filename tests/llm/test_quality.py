"""Test the label model on votes of known accuracy, and the classifier on held-out documents. All junk is synthetic."""

import random

import numpy as np
import pytest

from scoreloom.llm.labellers import ABSTAIN, BAD, GOOD, LabelModel
from scoreloom.llm.quality import (
    classify_quality,
    filter_by_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)
from tests.rows import index_by_key, collect_rows

JUNK_TEXT_GENERATORS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words[:15] * 6),
    lambda words: " ".join(word for word in words[:4] for _ in range(25)),
    lambda words: " | ".join(word for word in words if len(word) > 4),
]


def mixed(seed: int, count: int) -> dict[int, str]:
    """Generate texts keyed by document ID, where every fifth text is junk."""
    rng = random.Random(seed)
    return {
        n: (
            generate_prose(rng, rng.randint(2, 30))
            if n % 5
            else JUNK_TEXT_GENERATORS[n % 4](generate_prose(rng).split())
        )
        for n in range(count)
    }


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        documents(spark, mixed(1, 600).items(), clashing=True), max_train_docs=400
    )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.5])
    accuracy_on_bad = np.array([0.6, 0.85, 0.9, 0.3, 0.5])
    is_good = rng.random((50_000, 1)) < 0.65
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random((50_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )

    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.65, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    model_predictions = label_model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_predictions == is_good[:, 0])
        > np.mean(majority_predictions == is_good[:, 0]) + 0.03
    )


def test_rejects_held_out_junk_and_keeps_prose(spark, model):
    keep_flags = index_by_key(
        collect_rows(classify_quality(documents(spark, mixed(2, 200).items()), model)),
        "doc_id",
        "keep",
    )
    assert keep_flags == {doc_id: doc_id % 5 != 0 for doc_id in range(200)}


def test_clean_corpus_is_unchanged(spark):
    docs_df = documents(
        spark, [row for row in mixed(3, 200).items() if row[0] % 5], clashing=True
    )
    assert collect_rows(filter_by_quality(docs_df)) == collect_rows(docs_df)


def test_handles_edge_case_rows_and_detects_junk_after_clean_prefix(spark, model):
    long_text = generate_prose(random.Random(4), 12_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, long_text[:3000] + JUNK_TEXT_GENERATORS[0](long_text.split())),
        (21, long_text),
        (21, long_text),
    ]
    scored = collect_rows(
        classify_quality(
            documents(spark, rows, clashing=True).selectExpr("*", "'old' AS score"),
            model,
        )
    )
    assert [row["score"] for row in scored[:3]] == [0, 0, 0]
    assert [row["keep"] for row in scored[-4:]] == [True, False, True, True]
    assert all(
        0 <= row["score"] <= 1 and row[name] == "extra"
        for row in scored
        for name in COLLIDING_COLUMNS
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_empty_input_or_blank_texts_return_no_rows(spark, rows):
    assert filter_by_quality(documents(spark, rows)).isEmpty()
