"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to find candidate pairs.

Fingerprints are deduplicated first. Each distinct fingerprint is then assigned several join keys (see `golay`), and
pairs that share a key are verified by Hamming distance. Each bucket emits a spanning forest instead of all matching
pairs, so the output size stays linear even for a very large group of near duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm import golay
from scoreloom.llm.batches import to_list_array, map_texts, rebatch_by_key
from scoreloom.llm.components import connected_components, union_components
from scoreloom.llm.frames import fetch_documents, sample_by_hash, version
from scoreloom.llm.texts import Texts, counts_to_offsets, digests, run_starts
from scoreloom.session import stored

_SEED = 42
_VERIFY_ROWS = 200_000
_SAMPLED_PER_TILE = 64


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the lowercased word shingles, counting duplicates.
    A text shorter than `shingle_words` is treated as a single shingle. A text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_texts(partial(_simhash, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 200_000,
) -> DataFrame:
    """Return each row's `doc_id`, `version`, `fingerprint` (16 hex digits) and `component_id` (its group's minimum id).

    A group is a connected component of documents linked by a Hamming distance of at most `max_distance`. Null and empty
    texts have fingerprint 0 and are matched like any other text. Duplicate rows get identical results. Rows with a null
    id are excluded from matching and get a null `component_id`. Other columns are ignored, and empty input returns an
    empty result. Buckets with more than about `max_bucket` fingerprints are split across tasks, which does not affect
    the result.
    """
    fingerprints = stored(
        docs.select(
            "doc_id",
            version().alias("version"),
            fingerprint(shingle_words).alias("node"),
        ),
        "fingerprints",
    )
    has_id = F.col("doc_id").isNotNull()
    nodes = stored(
        fingerprints.filter(has_id)
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )
    labels = connected_components(
        spanning_links(nodes.select("node"), max_distance, max_bucket)
    )
    min_ids = stored(
        labels.join(nodes, "node")
        .groupBy("label")
        .agg(F.min("first_id").alias("smallest")),
        "groups",
    )
    groups = nodes.join(labels.join(min_ids, "label"), "node", "left").select(
        "node", F.coalesce("smallest", "first_id").alias("component_id")
    )
    return fingerprints.join(stored(groups, "grouped-prints"), "node", "left").select(
        "doc_id",
        "version",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.when(has_id, F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all columns, for each id that is the minimum of a group. Rows with a null id are all kept."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id", "version")
        .distinct()
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(
        fetch_documents(docs, canonical_keys).select("row.*", "text")
    )


def spanning_links(
    nodes: DataFrame, max_distance: int = 4, max_bucket: int = 200_000
) -> DataFrame:
    """Return spanning edges (`a`, `b`) between the distinct fingerprints in `node`.

    The edges produce the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find all pairs only at distances from 0 to {golay.MAX_DISTANCE}."
        )
    key = F.explode(F.arrow_udf(_keys, "array<int>")("node")).alias("key")

    # Detect skewed keys from a sample and split them into tiles. Each pair of tiles is compared in its own bucket.
    skewed_keys = (
        sample_by_hash(nodes, F.col("node"), max_bucket, _SAMPLED_PER_TILE)
        .select(key)
        .groupBy("key")
        .agg(F.ceil(F.count("*") / min(_SAMPLED_PER_TILE, max_bucket)).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile_id = F.pmod(F.hash("node"), num_tiles)
    tile_pair_id = F.least(tile_id, "other") * num_tiles + F.greatest(tile_id, "other")
    buckets = (
        nodes.repartition(
            int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node"
        )
        .select("node", key)
        .join(stored(skewed_keys, "crowded-keys"), "key", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            (F.shiftleft(tile_pair_id, golay.KEY_BITS) + F.col("key")).alias("bucket"),
            "node",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return stored(
        buckets.mapInArrow(
            partial(_verify_candidates, max_distance), "a long, b long"
        ).distinct(),
        "links",
    )


def _simhash(shingle_words: int, texts: Texts) -> pa.Array:
    words = texts.words()
    normalised, positions = texts.lower().single_spaced(words)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    bounds = counts_to_offsets(shingle_counts)
    first_word = np.arange(bounds[-1]) + np.repeat(
        words.bounds[:-1] - bounds[:-1], shingle_counts
    )
    next_word = np.minimum(
        first_word + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )
    hashes = digests(
        normalised.tobytes(),
        positions[first_word],
        positions[next_word] - 1,
        xxhash.xxh64_intdigest,
        _SEED,
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    bit_counts = np.array(
        [
            bits[start:end].sum(axis=0, dtype=np.int32)
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    return pa.array(
        np.packbits(bit_counts > shingle_counts[:, None] // 2).view(np.int64)
    )


def _keys(fingerprints: pa.Array) -> pa.Array:
    keys = golay.fuzzy_keys(fingerprints.to_numpy())
    return to_list_array(keys[keys >= 0], counts_to_offsets((keys >= 0).sum(axis=1)))


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", _VERIFY_ROWS):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["node"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in _close_pairs(
            buckets, fingerprints.view(np.uint64), max_distance
        ):
            is_canonical = golay.canonical_shared_key(
                fingerprints[left], fingerprints[right]
            ) == buckets[left] % (1 << golay.KEY_BITS)
            union_components(roots, left[is_canonical], right[is_canonical])
        has_parent = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"a": fingerprints[roots[has_parent]], "b": fingerprints[has_parent]}
        )


def _close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of rows that share a bucket and are within `max_distance`, in chunks of bounded size."""
    pairs, num_pairs = [], 0
    for order, candidate_counts in _candidate_runs(buckets, fingerprints, max_distance):
        rows = np.flatnonzero(candidate_counts)
        ordered = fingerprints[order]
        offset = 1
        while len(rows):
            matches = rows[
                np.bitwise_count(ordered[rows] ^ ordered[rows + offset]) <= max_distance
            ]
            pairs.append(order[[matches, matches + offset]])
            num_pairs += len(matches)
            if num_pairs >= _VERIFY_ROWS:
                yield np.hstack(pairs)
                pairs, num_pairs = [], 0
            rows = rows[candidate_counts[rows] > offset]
            offset = offset + 1
    if pairs:
        yield np.hstack(pairs)


def _candidate_runs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return row orderings, each paired with the number of subsequent rows that each row must be compared with.

    Bucket sizes grow with the corpus. Fingerprints within `max_distance` match exactly on at least one of
    `max_distance + 1` bit bands, so large buckets are subdivided by each band in turn when that saves comparisons.
    """

    def count_remaining_in_group(is_group_start: np.ndarray) -> np.ndarray:
        ends = np.flatnonzero(np.roll(is_group_start, -1))
        return ends[np.cumsum(is_group_start) - 1] - np.arange(len(is_group_start))

    unbanded_counts = count_remaining_in_group(run_starts(buckets))
    if unbanded_counts.mean() > 64:
        banded_runs = []
        for band in range(max_distance + 1):
            bits = fingerprints & np.uint64(
                sum(1 << bit for bit in range(band, 64, max_distance + 1))
            )
            order = np.lexsort((bits, buckets))
            banded_runs.append(
                (
                    order,
                    count_remaining_in_group(
                        run_starts(buckets) | run_starts(bits[order])
                    ),
                )
            )
        if sum(counts.sum() for _, counts in banded_runs) < unbanded_counts.sum():
            return banded_runs
    return [(np.arange(len(fingerprints)), unbanded_counts)]
