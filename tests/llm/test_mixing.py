"""Test the source mix against its target sizes, and its blocks against the input documents."""

import random
from collections import Counter

import numpy as np
import pytest

from scoreloom.llm.mixing import Recipe, permute_indices, plan_mix
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import COLLIDING_COLUMNS, documents
from tests.rows import index_by_key, collect_rows

WEIGHTS = {"hot": 1.0, "small": 5.0, "medium": 2.0, None: 1.0, "blank": 3.0}
MIXING_RECIPE = Recipe(volume=1.2, max_epochs=2, block_words=8, shard_blocks=10)


def create_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which each word encodes its document ID and position."""
    rng = random.Random(1)
    sources = (
        ["hot"] * 120 + ["small"] * 3 + ["medium"] * 30 + [None] * 50 + ["blank"] * 2
    )
    sizes = [
        0 if source == "blank" else 700 if n == 5 else rng.randrange(50)
        for n, source in enumerate(sources)
    ]
    texts = [
        "\n ".join(f"{n}:{position}" for position in range(size)) or None
        for n, size in enumerate(sizes)
    ]
    return documents(spark, enumerate(texts), sources, clashing=True)


@pytest.fixture(scope="module")
def mix(spark, corpus):
    return plan_mix(corpus, create_weights_df(spark, WEIGHTS), MIXING_RECIPE)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or np.mean(first == second) < 0.3


def test_sources_meet_targets_within_max_epochs(mix):
    report = collect_rows(mix.report())
    sizes = Counter()
    sampled_words = Counter()
    for row in report:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = brute_force.mix_targets(
        sizes, WEIGHTS, MIXING_RECIPE.volume, MIXING_RECIPE.max_epochs
    )

    assert (
        len(report) == 205
        and targets["medium"] == 2 * sizes["medium"]
        and targets["hot"] < sizes["hot"]
    )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    for row in report:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] <= 2 * row["size"]


def test_blocks_and_excerpts_match_reported_word_counts(corpus, mix):
    blocks = collect_rows(mix.blocks(corpus))
    excerpts = collect_rows(mix.excerpts(corpus))
    word_counts = Counter(word for block in blocks for word in block["tokens"])
    assert word_counts == Counter(
        word for row in excerpts for word in row["text"].split()
    )
    reported_counts = Counter(
        index_by_key(collect_rows(mix.report()), "doc_id", "taken")
    )
    assert (
        Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == reported_counts
    )
    assert (
        max(
            Counter(
                (block["epoch"], word) for block in blocks for word in block["tokens"]
            ).values()
        )
        == 1
    )
    assert sum(
        len(block["tokens"]) != MIXING_RECIPE.block_words for block in blocks
    ) <= 2 * len(WEIGHTS)
    assert all(row[name] == "extra" for row in excerpts for name in COLLIDING_COLUMNS)


def test_shards_are_balanced_with_varying_source_proportions(mix):
    slots = index_by_key(collect_rows(mix.slots), ("shard", "slot"), "origin")
    shard_sizes = Counter(shard for shard, _ in slots)
    hot_counts = Counter(
        shard for (shard, _), origin in slots.items() if origin["source"] == "hot"
    )
    assert len(shard_sizes) > 64 and set(shard_sizes.values()) <= {9, 10}
    assert len(set(hot_counts.values())) > 3 and max(hot_counts.values()) < 10


def test_mix_is_deterministic_and_depends_on_seed(spark, corpus, mix):
    weights_df = create_weights_df(spark, WEIGHTS)
    assert_same_rows(
        collect_rows(
            plan_mix(corpus.repartition(5), weights_df, MIXING_RECIPE).pieces()
        ),
        collect_rows(mix.pieces()),
    )
    reseeded_mix = plan_mix(corpus, weights_df, Recipe(1.2, 2, 8, 10, seed=1))
    assert index_by_key(
        collect_rows(reseeded_mix.report()), "doc_id", "taken"
    ) != index_by_key(collect_rows(mix.report()), "doc_id", "taken")


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, " d  e "), (2, "unwanted")]
    docs_df = documents(spark, rows, ["web"] * 4 + ["unlisted"])
    mix = plan_mix(
        docs_df, create_weights_df(spark, {"web": 1.0, "absent": 9.0}), Recipe(volume=5)
    )
    assert sorted(
        (row["size"], row["taken"]) for row in collect_rows(mix.report())
    ) == [(1, 0), (1, 2), (2, 4), (2, 4)]
    assert Counter(row["text"] for row in collect_rows(mix.excerpts(docs_df))) == {
        "a b": 2,
        "c": 2,
        " d  e ": 2,
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        plan_mix(documents(spark, []), create_weights_df(spark, WEIGHTS))
        .report()
        .isEmpty()
    )
