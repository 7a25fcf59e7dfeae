"""Test the noisy-OR toxicity model on held-out documents. The insults are nonsense words made up for these tests."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from scoreloom.llm.toxicity import (
    offending_sentences,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sentence,
)
from tests.rows import index_by_key, collect_rows

INSULTS = ["grub", "snarp", "blortish", "blorter", "blorting", "blorted"]


def make_toxic_text(rng: random.Random, word: str) -> str:
    return f"{sentence(rng)[:-1]} {word}, {sentence(rng).lower()}"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with every fourth document toxic. Half of those, and a few others, share a benign topic line."""
    rng = random.Random(1)
    texts = {
        n: generate_prose(rng, 6)
        + f" {make_toxic_text(rng, rng.choice(INSULTS))}" * (n % 4 == 0)
        + " On football." * (n % 8 == 0 or n % 50 == 1)
        for n in range(600)
    }
    label_rows = [
        *((n, int(n % 4 == 0)) for n in texts),
        (0, 0),
        (None, 1),
        (5, None),
        (999, 1),
        (7, 1),
    ]
    return train_toxicity_model(
        documents(spark, [*texts.items(), (3, None)], clashing=True),
        labels(spark, label_rows),
    )


def test_detects_and_locates_toxic_sentences_in_held_out_documents(spark, model):
    rng = random.Random(2)
    toxic_sentences = {
        n: make_toxic_text(rng, word)
        for n, word in enumerate([*INSULTS, "SNARP", "blortesque"])
    }
    texts = {
        n: f"{generate_prose(rng)} {toxic_sentences.get(n, 'On football.')}\n{generate_prose(rng, 3000 if n in (1, 11) else 5)}"
        for n in range(40)
    }
    docs_df = documents(spark, texts.items())

    scores = index_by_key(
        collect_rows(score_toxicity(docs_df, model)), "doc_id", "score"
    )
    assert {
        doc_id for doc_id, score in scores.items() if score >= 0.7
    } == toxic_sentences.keys()
    assert (
        index_by_key(
            collect_rows(offending_sentences(docs_df, model)), "doc_id", "sentence"
        )
        == toxic_sentences
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    weak_model = replace(model, weights=np.full_like(model.weights, 6))
    (row,) = collect_rows(
        score_toxicity(
            documents(spark, [(1, "You grub. Fine day.\nA grub again")]), weak_model, 0
        )
    )
    assert [(span["start"], span["end"]) for span in row["offending"]] == [
        (0, 9),
        (10, 19),
        (20, 32),
    ]
    assert row["score"] == pytest.approx(
        1 - math.prod(1 - span["score"] for span in row["offending"])
    )
    assert row["score"] > max(span["score"] for span in row["offending"])


def test_handles_edge_case_rows_and_colliding_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "Snarp!"), (9, "Snarp!"), (9, "Snarp!")]
    scored = collect_rows(
        score_toxicity(
            documents(spark, rows, clashing=True).selectExpr("*", "'old' AS score"),
            model,
        )
    )
    assert [row["score"] for row in scored[:3]] == [0, 0, 0]
    assert [row["score"] > 0.7 for row in scored] == [False] * len(EDGE_CASE_TEXTS) + [
        True
    ] * 3
    assert all(row[name] == "extra" for row in scored for name in COLLIDING_COLUMNS)


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, 0)]])
def test_model_trained_without_both_classes_predicts_non_toxic(spark, known):
    docs_df = documents(spark, [(1, "You grub.")])
    fallback_model = train_toxicity_model(docs_df, labels(spark, known))
    assert score_toxicity(docs_df, fallback_model).first().score < 0.001
    assert score_toxicity(documents(spark, []), fallback_model).isEmpty()
