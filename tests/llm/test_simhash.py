"""Test SimHash grouping against brute-force pairwise comparison, and verify the Golay key guarantees."""

import random

import numpy as np
import pytest

from scoreloom.llm import golay, simhash
from scoreloom.llm.components import connected_components, union_components
from scoreloom.llm.frames import fetch_documents
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.rows import index_by_key, collect_rows


def flip_random_bits(
    rng: np.random.Generator, fingerprints: np.ndarray, bits: int
) -> np.ndarray:
    bit_positions = rng.random((len(fingerprints), 64)).argsort(axis=1)[:, :bits]
    return fingerprints ^ (1 << bit_positions).sum(axis=1)


def random_fingerprints(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, count)


def test_every_word_has_one_or_six_nearby_codewords():
    codeword_indices = golay.nearby_indices(np.arange(1 << 11))
    assert np.bincount((codeword_indices >= 0).sum(axis=1)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]


@pytest.mark.parametrize("bits", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_max_distance_share_canonical_key(bits):
    rng = np.random.default_rng(bits)
    left = random_fingerprints(rng, 20_000)
    right = flip_random_bits(rng, left, bits)
    shared_keys = golay.canonical_shared_key(left, right)
    assert (shared_keys >= 0).all() and (
        shared_keys == golay.canonical_shared_key(right, left)
    ).all()
    assert all(
        (golay.fuzzy_keys(side) == shared_keys[:, None]).any(axis=1).all()
        for side in (left, right)
    )


@pytest.mark.parametrize(("distance", "max_bucket"), [(4, 1000), (4, 8), (5, 1000)])
def test_spanning_links_match_brute_force_components(spark, distance, max_bucket):
    rng = np.random.default_rng(1)
    seeds = random_fingerprints(rng, 60)
    dense_cluster = flip_random_bits(rng, np.full(150, seeds[0]), 3)
    fingerprints = np.unique(
        np.concatenate(
            [
                seeds,
                dense_cluster,
                *(flip_random_bits(rng, seeds, bits) for bits in (1, 4, 5, 6)),
            ]
        )
    )
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "node long"
    )

    edges = simhash.spanning_links(nodes_df, distance, max_bucket).toArrow()
    roots = np.arange(len(fingerprints))
    union_components(
        roots,
        *(
            np.searchsorted(fingerprints, edges[endpoint].to_numpy())
            for endpoint in "ab"
        ),
    )
    assert dict(enumerate(roots.tolist())) == brute_force.components(
        dict(enumerate(fingerprints.tolist())), distance
    )


def test_oversized_bucket_is_split_by_bands_without_losing_pairs():
    rng = np.random.default_rng(2)
    seeds = random_fingerprints(rng, 1000)
    fingerprints = np.concatenate([seeds, flip_random_bits(rng, seeds, 4)]).view(
        np.uint64
    )
    buckets = np.zeros(2000, np.int64)
    assert len(simhash._candidate_runs(buckets, fingerprints, 4)) == 5
    pairs = np.hstack(list(simhash._close_pairs(buckets, fingerprints, 4)))
    assert {tuple(sorted(pair)) for pair in pairs.T.tolist()} == {
        (n, n + 1000) for n in range(1000)
    }


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(100)] + [(1000, n) for n in range(1001, 1100)]
    labels = index_by_key(
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        ),
        "node",
        "label",
    )
    assert len(labels) == 201 and labels[0] != labels[1000]
    assert all(
        label == labels[0 if node < 1000 else 1000] for node, label in labels.items()
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(3)
    originals = [generate_prose(rng, 60) for _ in range(12)]
    edited = [
        text.replace(rng.choice(text.split()), "edit", 1)
        for text in originals
        for _ in range(3)
    ]
    texts = dict(
        enumerate(
            [
                *edited,
                *originals,
                originals[0].swapcase(),
                *EDGE_CASE_TEXTS,
                "a b c d",
                "a b c d e",
                generate_prose(rng, 900),
            ]
        )
    )

    groups = collect_rows(
        simhash.near_duplicate_groups(documents(spark, texts.items(), clashing=True))
    )
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    assert index_by_key(groups, "doc_id", "fingerprint") == {
        doc_id: f"{value:016x}" for doc_id, value in fingerprints.items()
    }
    assert index_by_key(groups, "doc_id", "component_id") == brute_force.components(
        fingerprints, 4
    )
    assert len({row["component_id"] for row in groups}) < len(
        set(fingerprints.values())
    )


def test_keeps_one_row_per_group_and_passes_through_null_ids(spark):
    rows = [
        (None, "same text"),
        (2, "same text"),
        (2, "same text"),
        (3, "SAME  text"),
        (3, "other"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == [rows[1], rows[4], rows[5], rows[0]]


def test_empty_input_returns_no_rows_and_distance_above_max_raises(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distances"):
        simhash.spanning_links(spark.range(1).toDF("node"), golay.MAX_DISTANCE + 1)


def test_fetch_documents_shuffles_texts_once_for_dedup_and_join(spark, settings):
    keys_df = spark.createDataFrame([], "doc_id long, version int")
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = fetch_documents(
            documents(spark, [(1, "a"), (2, "b")]).repartition(2), keys_df
        )._jdf.queryExecution()
        assert plan.executedPlan().toString().count("Exchange hashpartitioning") == 2
