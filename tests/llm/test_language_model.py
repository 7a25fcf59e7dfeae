"""Test the context-mixing model on held-out text, and the unigram baseline against a brute-force reference."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import context_mixing, language_model, unigram
from scoreloom.llm.language_model import score_documents, train_language_model
from scoreloom.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)
from tests.rows import index_by_key, collect_rows

TABLE_BITS = 14
TRAINING_TEXTS = [
    *(generate_prose(random.Random(seed)) for seed in range(400)),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, enumerate(TRAINING_TEXTS), clashing=True), TABLE_BITS
    )


def bits_per_byte(spark, model, *texts):
    scores = index_by_key(
        collect_rows(score_documents(documents(spark, enumerate(texts)), model)),
        "doc_id",
        "bits_per_byte",
    )
    return [scores[doc_id] for doc_id in range(len(texts))]


def test_count_tables_include_every_training_byte(model):
    events = np.concatenate(
        [
            context_mixing.events_of(Texts.of(pa.array([text], pa.string())))[0]
            for text in TRAINING_TEXTS
        ]
    )
    counts = np.bincount(
        context_mixing.event_slots(events, TABLE_BITS).ravel(),
        minlength=len(model.odds),
    )
    assert len(events) == sum(
        1 + sum(len(word) + 1 for word in brute_force.words(text))
        for text in TRAINING_TEXTS
    )
    assert np.array_equal(model.odds, context_mixing.bucket_odds(counts))


def test_next_byte_probabilities_sum_to_one(model):
    events, _ = context_mixing.events_of(Texts.of(pa.array(["The kalo unseen"])))
    for event in events:
        candidates = (
            event & ~np.uint64(0xFF << 32) | np.arange(256, dtype=np.uint64) << 32
        )
        bits = context_mixing.Mixer(model.mixer).cost(
            context_mixing.predict(candidates, model.odds, TABLE_BITS)
        )
        assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_loss_is_low_and_improves_with_trained_mixer(spark, model):
    text = generate_prose(random.Random(-1), 3000)
    held_out_bpb, reversed_bpb = bits_per_byte(spark, model, text, text[::-1])
    (untrained_bpb,) = bits_per_byte(
        spark, replace(model, mixer=context_mixing.Mixer.untrained().parameters), text
    )
    assert (
        held_out_bpb < 1.9 and held_out_bpb < 0.98 * untrained_bpb and reversed_bpb > 5
    )


def test_training_is_independent_of_partitioning_and_aggregation_depth(
    spark, model, monkeypatch
):
    monkeypatch.setattr(language_model, "_TASKS_PER_SUM", 2)
    retrained = train_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)).repartition(5), TABLE_BITS
    )
    assert np.array_equal(retrained.odds, model.odds)
    assert retrained.mixer == pytest.approx(model.mixer, abs=1e-6)


def test_scores_ignore_case_and_extra_whitespace(spark, model):
    rows = [
        (1, "The  KALO\n"),
        (1, "the kalo"),
        (None, "the kalo"),
        (2, None),
        (3, ""),
        (4, " "),
    ]
    scored = collect_rows(
        score_documents(
            documents(spark, rows, clashing=True).selectExpr("*", "'old' AS bits"),
            model,
        )
    )
    assert (
        len({row["score"] for row in scored[:3]})
        == len({row["score"] for row in scored[3:]})
        == 1
    )
    assert scored[0]["bits"] == pytest.approx(10 * scored[0]["bits_per_byte"])
    assert scored[0]["bits"] == pytest.approx(-scored[0]["score"] / math.log10(2))


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    empty_model = train_language_model(documents(spark, []), TABLE_BITS)
    assert bits_per_byte(spark, empty_model, "any text", None) == pytest.approx([8, 8])
    assert score_documents(documents(spark, []), empty_model).isEmpty()


@pytest.mark.parametrize(
    ("training", "max_frequent"),
    [(TRAINING_TEXTS, 0), (TRAINING_TEXTS, 200), (TRAINING_TEXTS, 10**6), ([], 200)],
)
def test_unigram_scores_match_brute_force_for_any_broadcast_size(
    spark, training, max_frequent
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(-2), 500),
        "x" * 100,
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[0],
    ]
    docs = documents(spark, [(None, text) for text in texts], clashing=True).selectExpr(
        "*", "text AS copy"
    )
    counts = unigram.count_tokens(documents(spark, enumerate(training)))

    scored = collect_rows(
        unigram.unigram_scores(docs, counts, max_frequent=max_frequent)
    )
    expected = dict(zip(texts, brute_force.unigram_scores(training, texts)))
    assert len(scored) == len(texts)
    for row in scored:
        actual = [
            row[name] for name in ("n_tokens", "n_known", "train_tokens", "base_score")
        ]
        assert actual == pytest.approx(expected[row["copy"]], rel=1e-12, abs=1e-9)
        assert all(row[name] == "extra" for name in COLLIDING_COLUMNS)
