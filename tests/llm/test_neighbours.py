"""Test k-means tree search against brute-force nearest neighbour search."""

import math
import re

import numpy as np
import pytest

from scoreloom.llm import neighbours
from scoreloom.llm.kmeans_tree import KMeansTree, l2_normalise
from scoreloom.llm.neighbours import build_index, nearest_neighbours
from tests.llm.corpus import COLLIDING_COLUMNS
from tests.rows import index_by_key, collect_rows


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def compute_recall_at_k(results: list[dict], vectors: np.ndarray, k: int) -> float:
    cosines = l2_normalise(vectors) @ l2_normalise(vectors).T
    np.fill_diagonal(cosines, -2)
    assert all(
        row["score"]
        == pytest.approx(cosines[row["query_id"], row["vec_id"]], abs=1e-12)
        for row in results
    )
    kth_scores = np.sort(cosines)[:, -k]
    return np.mean(
        [
            cosines[row["query_id"], row["vec_id"]] >= kth_scores[row["query_id"]]
            for row in results
        ]
    )


def test_best_bin_first_starts_at_query_leaf_and_visits_each_leaf_once():
    vectors = l2_normalise(np.random.default_rng(1).normal(size=(2000, 8)))
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=20)
    leaves = tree.leaves_of(vectors)
    assert np.bincount(leaves).max() <= 20
    for vector, leaf in zip(vectors[:20], leaves):
        visit_order = list(tree.best_bin_first(vector))
        assert (
            visit_order[0] == leaf
            and len(visit_order) == len(set(visit_order)) == tree.leaf_count
        )


@pytest.mark.parametrize(
    ("spread", "most_visited"),
    [(0.2, 0.15), (10.0, 0.9)],
    ids=["clustered", "shapeless"],
)
def test_calibrated_recall_generalises_to_held_out_queries(spark, spread, most_visited):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 24))[
        rng.integers(40, size=3000)
    ] + spread * rng.normal(size=(3000, 24))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(
        embeddings_df, sample_size=1500, branching=8, leaf_size=24, shard_rows=256
    )

    calibration = index.calibrate(embeddings_df.filter("vec_id % 20 = 1"), 5, 0.95)
    results = collect_rows(
        index.search(embeddings_df.filter("vec_id % 20 = 0"), 5, calibration.visits)
    )
    assert (
        calibration.recall >= 0.95
        and calibration.visits <= most_visited * index.tree.leaf_count
    )
    assert len(results) == 150 * 5 and compute_recall_at_k(results, vectors, 5) >= 0.9


def test_duplicate_vectors_are_split_across_shards_and_ties_break_by_lowest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, shard_rows=50)

    shard_sizes = [len(row["members"]) for row in collect_rows(index.shards)]
    assert sum(shard_sizes) == 900 and max(shard_sizes) < 100
    results = index_by_key(
        collect_rows(index.search(embeddings_df.filter("vec_id = 6"), 5, visits=1)),
        "rank",
        "vec_id",
    )
    assert results == {1: 0, 2: 3, 3: 9, 4: 12, 5: 15}


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [1e300, 1e300]),
        (12, [-1e-300]),
        (12, [5.0, 5.0]),
        (10, [1.0, 0.0]),
    ]
    embeddings_df = embeddings(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS)
    )

    results = index_by_key(
        collect_rows(
            nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id <= 10"))
        ),
        ("query_id", "rank"),
        "vec_id",
        "score",
    )
    assert results == {
        (10, 1): (11, pytest.approx(math.sqrt(0.5))),
        (10, 2): (12, -1.0),
    }


def test_empty_embeddings_or_queries_return_no_neighbours(spark):
    single_row_df = embeddings(spark, [(1, [1.0, 2.0])])
    empty_df = embeddings(spark, [])
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(single_row_df, empty_df).isEmpty()
    )


def test_no_vectors_are_broadcast(spark):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(4).normal(size=(300, 8)).tolist())
    )
    result_df = build_index(embeddings_df, shard_rows=20).search(
        embeddings_df.filter("vec_id % 50 = 0"), 5, visits=3
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Broadcast\w+Join \[?(\w+)", plan)) == {"leaf"}
    assert re.search(
        r"BroadcastExchange.*\n.*\[leaf#\d+, ?start#\d+L, ?size#\d+L\]", plan
    )


def test_exhaustive_search_is_exact_across_shards_and_batches(
    spark, settings, monkeypatch
):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8))
    # Add near-duplicates whose similarities are indistinguishable in single precision.
    vectors[::4] = vectors[0] + 1e-4 * rng.normal(size=(150, 8))
    cosines = l2_normalise(vectors) @ l2_normalise(vectors).T
    np.fill_diagonal(cosines, -2)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, shard_rows=16)

    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 250)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        results = index_by_key(
            collect_rows(index.search(embeddings_df, 5, index.tree.leaf_count)),
            ("query_id", "rank"),
            "vec_id",
        )
    expected_ids = np.argsort(-cosines)[:, :5]
    assert results == {
        (query_id, position + 1): vec_id
        for (query_id, position), vec_id in np.ndenumerate(expected_ids)
    }
