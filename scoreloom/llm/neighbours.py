"""Approximate nearest neighbours by cosine similarity, using a hierarchical k-means tree with calibrated recall.

The tree is fitted on a bounded sample; every row is then assigned to a leaf. Leaves are packed into shards of bounded
size, and a large leaf spans several shards. Queries traverse the tree in best-bin-first order. The number of leaves to
visit depends on the data, so it is calibrated: it is increased until a sample of the queries reaches the target recall
against a full scan.

A task holds one *section*, a bounded range of shards, in memory and streams the queries routed to it. Both reach the
task in one shuffle. A join is unsuitable: Spark estimates the routed queries at the size of their source table, and
broadcasts them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.batches import to_list_array, append_columns
from scoreloom.llm.frames import sample_by_hash
from scoreloom.llm.kmeans_tree import KMeansTree, l2_normalise
from scoreloom.llm.texts import counts_to_offsets, run_starts
from scoreloom.operators.skew import top_n_per_group
from scoreloom.session import stored

# Maximum vector components per section, and the approximate number of queries per task.
_SECTION_NUMBERS = 1 << 23
_BLOCK_QUERIES = 1 << 19
# Maximum rows on either side of a matrix product, and maximum pairs per exact-scoring batch.
_TILE_ROWS = 1024
_EXACT_PAIRS = 4096
_CANDIDATE_DTYPE = np.dtype(
    [("vec_id", np.int64), ("leaf", np.int32), ("score", np.float64)], align=True
)


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query, and the resulting recall against a full scan on the sample."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """The tree, each node's start offset in the global row order, and the rows with their `leaf` and `shard`."""

    tree: KMeansTree
    starts: np.ndarray
    shard_rows: int
    rows: DataFrame

    @property
    def shards(self) -> DataFrame:
        """One row per `shard`, with its rows collected into `members`."""
        return self.rows.groupBy("shard").agg(
            F.collect_list(F.struct("vec_id", "embedding", "leaf")).alias("members")
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> Calibration:
        """Find the fewest leaf visits, in 10% increments, at which about `sample_size` queries reach `recall`."""
        valid = _clean_embeddings(queries)
        sample = stored(
            sample_by_hash(valid, F.col("vec_id"), valid.count(), sample_size),
            "calibration-queries",
        )
        table = sample.toArrow()
        vectors = l2_normalise(
            _to_scaled_matrix(
                table["embedding"].combine_chunks(), self.tree.centroids.shape[1]
            )
        )
        leaf_ranks = {
            query_id: {
                leaf: rank
                for rank, leaf in enumerate(self.tree.best_bin_first(vector), 1)
            }
            for query_id, vector in zip(table["vec_id"].to_pylist(), vectors)
        }
        ground_truth = (
            self._search(sample, k, self.tree.leaf_count)
            .select("query_id", "leaf")
            .collect()
        )
        required_visits = np.array(
            [leaf_ranks[query_id][leaf] for query_id, leaf in ground_truth] or [1]
        )
        visits = 1
        while np.mean(required_visits <= visits) < min(recall, 1):
            visits = math.ceil(visits * 1.1)
        return Calibration(
            min(visits, self.tree.leaf_count), float(np.mean(required_visits <= visits))
        )

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` rows in its first `visits` leaves.

        A query visits additional leaves until it has at least `k` candidates besides its own row.
        """
        neighbours = self._search(
            stored(_clean_embeddings(queries), "queries"), k, visits
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        cores = queries.sparkSession.sparkContext.defaultParallelism
        num_rows = int(self.starts[-1])
        dimensions = self.tree.centroids.shape[1]
        # A query is replicated to every section it visits, so sections are as large as memory and parallelism allow.
        section_shards = max(
            math.ceil(
                min(num_rows / cores, _SECTION_NUMBERS / dimensions) / self.shard_rows
            ),
            1,
        )
        section_rows = section_shards * self.shard_rows
        num_sections = 1 + num_rows // section_rows
        num_blocks = 1 + queries.count() // _BLOCK_QUERIES

        route = partial(_route_queries, self.tree, self.starts, section_rows, k, visits)
        routed_queries = (
            queries.repartition(max(cores, num_sections) * num_blocks, "vec_id")
            .mapInArrow(
                route,
                "vec_id long, embedding array<double>, section long, leaves array<int>",
            )
            .withColumns(
                {
                    "block": F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)),
                    "is_query": F.lit(True),
                }
            )
        )
        index_rows = self.rows.selectExpr(
            "vec_id",
            "embedding",
            f"shard div {section_shards} AS section",
            "array(leaf) AS leaves",
            f"explode(sequence(0, {num_blocks - 1})) AS block",
            "false AS is_query",
        )
        candidates = (
            index_rows.unionByName(routed_queries)
            .selectExpr(
                f"int(section * {num_blocks} + block) AS scan",
                "is_query",
                "vec_id",
                "embedding",
                "leaves",
            )
            .repartitionById(num_sections * num_blocks, "scan")
            .sortWithinPartitions("scan", "is_query", F.get("leaves", 0))
            .mapInArrow(
                partial(_scan_sections, k, dimensions),
                "query_id long, vec_id long, leaf int, score double",
            )
        )
        return top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )


def build_index(
    embeddings: DataFrame,
    sample_size: int = 32_768,
    branching: int = 32,
    leaf_size: int = 48,
    shard_rows: int = 2048,
) -> VectorIndex:
    """Index every valid row of `embeddings`; only the tree is fitted on a sample, of about `sample_size` rows."""
    if min(sample_size, leaf_size, shard_rows, branching - 1) < 1:
        raise ValueError(
            "The sample, leaves and shards need a size, and a node at least two branches."
        )
    valid = stored(_clean_embeddings(embeddings), "vectors")
    num_rows, dimensions = valid.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample = (
        sample_by_hash(valid, F.col("vec_id"), num_rows, sample_size)
        .select("embedding")
        .toArrow()
    )
    tree = KMeansTree.fit(
        l2_normalise(
            _to_scaled_matrix(sample["embedding"].combine_chunks(), dimensions)
        ),
        branching,
        leaf_size,
    )

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaves_of(l2_normalise(_to_scaled_matrix(vectors, dimensions)))
        )

    assigned = stored(
        valid.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("embedding")),
        "filed-vectors",
    )
    sizes = np.zeros(len(tree.children), np.int64)
    for node, size in assigned.groupBy("leaf").count().collect():
        sizes[node] = size
    starts = counts_to_offsets(sizes)
    leaf_ranges = pa.table(
        {
            "leaf": np.arange(len(sizes), dtype=np.int32),
            "start": starts[:-1],
            "size": sizes,
        }
    )
    sharded = assigned.join(
        F.broadcast(embeddings.sparkSession.createDataFrame(leaf_ranges)), "leaf"
    ).selectExpr(
        "vec_id",
        "embedding",
        "leaf",
        f"(start + pmod(xxhash64(vec_id, leaf), size)) div {shard_rows} AS shard",
    )
    return VectorIndex(tree, starts, shard_rows, sharded)


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Return each query's approximate top `k` rows: `query_id`, `rank`, `vec_id`, `score` and `calibrated_recall`.

    Both tables have `vec_id` and `embedding`; other columns are ignored. The score is the exact cosine similarity, ties
    go to the smaller id, and a query never matches the row with its own id. Rows with a null id are dropped, as are
    vectors that are null, zero, or contain a null or non-finite value. Rows are deduplicated by id, keeping the minimum
    vector, and short vectors are zero-padded. If either table is empty, so is the result.
    """
    index = build_index(embeddings)
    calibration = index.calibrate(queries, k, recall)
    return index.search(queries, k, calibration.visits).withColumn(
        "calibrated_recall", F.lit(calibration.recall)
    )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    return (
        df.filter(F.col("vec_id").isNotNull() & is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def _to_scaled_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert the vectors to matrix rows, padded or truncated to `dimensions`.

    Each row is scaled by a power of two, which is exact and keeps its squares within floating-point range.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])[
        :, :dimensions
    ]


def _route_queries(
    tree: KMeansTree,
    starts: np.ndarray,
    section_rows: int,
    k: int,
    visits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and section, listing the leaves to visit in that section."""
    sizes = np.diff(starts)
    for batch in batches:
        for row, vector in enumerate(
            l2_normalise(_to_scaled_matrix(batch["embedding"], tree.centroids.shape[1]))
        ):
            leaf_iter = tree.best_bin_first(vector)
            visited = list(islice(leaf_iter, visits))
            while (
                sizes[visited].sum() <= k
                and (next_leaf := next(leaf_iter, None)) is not None
            ):
                visited.append(next_leaf)
            leaves = np.sort(np.array(visited, np.int32)[sizes[visited] > 0])
            first_section = starts[leaves] // section_rows
            fanout = (starts[leaves + 1] - 1) // section_rows - first_section + 1
            sections = np.arange(fanout.sum()) + np.repeat(
                first_section - counts_to_offsets(fanout)[:-1], fanout
            )
            offsets = np.flatnonzero(run_starts(sections))
            by_section = to_list_array(
                np.repeat(leaves, fanout), np.append(offsets, len(sections))
            )
            yield append_columns(
                batch.take(np.full(len(offsets), row)),
                section=sections[offsets],
                leaves=by_section,
            )


@dataclass(frozen=True)
class _Tile:
    """A chunk of rows from one leaf: their ids, vectors, and single-precision unit vectors."""

    leaf: int
    ids: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray


def _scan_sections(
    k: int, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` rows in its leaves, per section. Index rows must precede queries, sorted by leaf."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in _run_bounds(
            2 * batch["scan"].to_numpy()
            + batch["is_query"].to_numpy(zero_copy_only=False)
        )
    )
    for _, section in groupby(runs, lambda run: run["scan"][0].as_py()):
        tiles = []
        for run in section:
            if run["is_query"][0].as_py():
                yield _top_k_rows(run, tiles, k, dimensions)
            else:
                tiles.extend(_iter_tiles(run, dimensions))


def _run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([*np.flatnonzero(run_starts(values)).tolist(), len(values)])


def _chunks(start: int, end: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, end)) for offset in range(start, end, size)
    )


def _iter_tiles(index_rows: pa.RecordBatch, dimensions: int) -> Iterator[_Tile]:
    ids = index_rows["vec_id"].to_numpy().copy()
    leaves = index_rows["leaves"].flatten().to_numpy()
    vectors = _to_scaled_matrix(index_rows["embedding"], dimensions)
    for start, end in _run_bounds(leaves):
        for rows in _chunks(start, end, _TILE_ROWS):
            yield _Tile(
                leaves[start],
                ids[rows],
                vectors[rows],
                l2_normalise(vectors[rows]).astype(np.float32),
            )


def _top_k_rows(
    queries: pa.RecordBatch, tiles: list[_Tile], k: int, dimensions: int
) -> pa.RecordBatch:
    """Return each query's top `k` rows from the tiles of its leaves.

    A matrix product prunes rows that miss the cutoff by more than its rounding error. The few remaining candidates are
    rescored exactly, pair by pair, so identical rows get identical scores.
    """
    query_ids = queries["vec_id"].to_numpy()
    max_length = queries["embedding"].value_lengths().to_numpy().max()
    vectors = _to_scaled_matrix(queries["embedding"], max(max_length, dimensions))
    sq_norms = (vectors * vectors).sum(axis=1)
    directions = l2_normalise(vectors)[:, :dimensions].astype(np.float32)
    tolerance = 2 * (dimensions + 2) * float(np.finfo(np.float32).eps)

    leaves = queries["leaves"].flatten().to_numpy()
    leaf_order = np.argsort(leaves, kind="stable")
    leaf_queries = np.repeat(
        np.arange(len(queries)), queries["leaves"].value_lengths().to_numpy()
    )[leaf_order]
    leaves = leaves[leaf_order]

    top_k = np.full((len(queries), k), np.array((0, 0, -np.inf), _CANDIDATE_DTYPE))
    for tile in tiles:
        for chunk in _chunks(
            leaves.searchsorted(tile.leaf),
            leaves.searchsorted(tile.leaf, "right"),
            _TILE_ROWS,
        ):
            active = leaf_queries[chunk]
            approx_scores = directions[active] @ tile.directions.T
            cutoff = top_k["score"][active, -1] - tolerance
            if not (has_candidates := approx_scores.max(axis=1) >= cutoff).any():
                continue
            active = active[has_candidates]
            approx_scores = approx_scores[has_candidates]
            cutoff = cutoff[has_candidates]
            if len(tile.ids) > k:
                # Keep k + 1, since the query's own row may be among them.
                cutoff = np.maximum(
                    cutoff, np.partition(approx_scores, -k - 1)[:, -k - 1] - tolerance
                )
            query_idx, rows = np.divmod(
                np.flatnonzero(approx_scores >= cutoff.astype(np.float32)[:, None]),
                len(tile.ids),
            )
            candidates = np.empty(len(rows), _CANDIDATE_DTYPE)
            candidates["vec_id"], candidates["leaf"] = tile.ids[rows], tile.leaf
            for pairs in _chunks(0, len(rows), _EXACT_PAIRS):
                neighbours = tile.vectors[rows[pairs]]
                query = active[query_idx[pairs]]
                products = (neighbours * vectors[query, :dimensions]).sum(axis=1)
                candidates["score"][pairs] = products / np.sqrt(
                    (neighbours * neighbours).sum(axis=1) * sq_norms[query]
                )
            not_self = candidates["vec_id"] != query_ids[active[query_idx]]
            top_k[active] = _merge_top_k(
                top_k[active], candidates[not_self], query_idx[not_self]
            )

    query_idx, ranks = np.nonzero(top_k["score"] > -np.inf)
    columns = {name: top_k[name][query_idx, ranks] for name in _CANDIDATE_DTYPE.names}
    return pa.record_batch({"query_id": query_ids[query_idx]} | columns)


def _merge_top_k(
    top_k: np.ndarray, candidates: np.ndarray, query_idx: np.ndarray
) -> np.ndarray:
    """Return the best k per query from `top_k` and `candidates`. `query_idx` maps each candidate to a `top_k` row."""
    num_queries, k = top_k.shape
    entries = np.concatenate([top_k.ravel(), candidates])
    query_idx = np.concatenate([np.arange(num_queries).repeat(k), query_idx])
    order = np.lexsort((entries["vec_id"], -entries["score"], query_idx))
    return entries[
        order[counts_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)]
    ]
