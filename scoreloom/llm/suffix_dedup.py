"""Exact deduplication of long byte substrings using a sparse, distributed suffix array.

Sorting every suffix would shuffle hundreds of times the corpus size. Instead, each window of `min_length` bytes selects
an *anchor*, its n-gram with the minimum hash (a minimizer), so identical windows select the same anchor at the same
offset. Adjacent windows with the same anchor are merged into a *piece*. Pieces are partitioned by anchor, and each task
builds forward and backward suffix arrays from the anchor positions. A window is a duplicate if both arrays match it to
the same other piece.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.batches import iter_text_slices, rebatch_by_key, append_columns
from scoreloom.llm.cuts import apply_cuts, text_bytes
from scoreloom.llm.deep_shallow import sort_suffixes
from scoreloom.llm.frames import select_identified_docs, document_join_condition, let
from scoreloom.llm.texts import Texts, digests, run_starts
from scoreloom.session import stored

# `lead` is the number of bytes before the anchor. In periodic text a piece repeats consecutively, and `reach` is the
# number of additional bytes those repeats cover.
_PIECE_SCHEMA = "doc_id long, version int, anchor long, digest long, start int, length int, lead int, reach int"
_COVERAGE_SCHEMA = "anchor long, digest long, low int, high int"
_SORT_ROWS = 20_000


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, max_bucket: int = 50_000
) -> DataFrame:
    """Add `removed` (the maximal duplicate byte ranges) and `kept` (the remaining bytes) to every row of `docs`.

    A duplicate is a substring of `min_length` bytes that also starts at any other position, including in the same text.
    All occurrences are removed, so no tie-breaking is needed. `kept` is binary because a removal may split a multi-byte
    character. Identical rows count as duplicates of each other. Rows with a null id are excluded from matching and keep
    all their bytes, while null and empty texts have no bytes to keep. Existing `removed` and `kept` columns are
    overwritten and all others pass through. Empty input returns an empty result.

    No task sorts more than `max_bucket` distinct pieces per anchor. Larger buckets are exploded into individual
    windows, which does not affect the result.
    """
    return apply_cuts(docs, find_repeated_ranges(docs, min_length, max_bucket))


def find_repeated_ranges(
    docs: DataFrame, min_length: int = 400, max_bucket: int = 50_000
) -> DataFrame:
    """Return possibly overlapping ranges (`doc_id`, `version`, `start`, `end`) covering exactly the duplicate bytes."""
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    pieces = stored(
        select_identified_docs(docs).mapInArrow(
            partial(_split_into_pieces, min_length), _PIECE_SCHEMA
        ),
        "pieces",
    )
    copies = F.sum(F.when(F.col("reach") > 0, 2).otherwise(1)).alias("copies")
    shared_anchors = stored(
        pieces.groupBy("anchor")
        .agg(copies)
        .filter(F.col("copies") > 1)
        .select("anchor"),
        "shared-anchors",
    )
    candidates = stored(
        pieces.join(shared_anchors, "anchor", "left_semi"), "shared-pieces"
    )

    # Deduplicate pieces so that each is sorted only once, regardless of how many documents contain it.
    location = F.min(F.struct("doc_id", "version", "start", "length", "lead")).alias(
        "place"
    )
    distinct_pieces = stored(
        candidates.groupBy("anchor", "digest").agg(copies, location), "distinct-pieces"
    )
    skewed_anchors = stored(
        distinct_pieces.groupBy("anchor").count().filter(F.col("count") > max_bucket),
        "crowded-anchors",
    )
    duplicate_ranges = (
        _with_bytes(distinct_pieces.join(skewed_anchors, "anchor", "left_anti"), docs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_cover_by_sorting, min_length), _COVERAGE_SCHEMA)
    )
    if not skewed_anchors.isEmpty():
        skewed_pieces = _with_bytes(
            distinct_pieces.join(skewed_anchors, "anchor", "left_semi"), docs
        )
        duplicate_ranges = duplicate_ranges.unionByName(
            _cover_by_windows(skewed_pieces, min_length)
        )
    return candidates.join(duplicate_ranges, ["anchor", "digest"]).select(
        "doc_id",
        "version",
        (F.col("start") + F.col("low")).alias("start"),
        (F.col("start") + F.col("high") + F.col("reach")).alias("end"),
    )


def _gram_length(min_length: int) -> int:
    """Return the anchor n-gram size, a power of two near one third of the window length.

    This is long enough to make chance matches rare and short enough to keep anchors far apart.
    """
    return 1 << max(min_length // 3, 1).bit_length() - 1


def _find_anchors(texts: Texts, min_length: int) -> np.ndarray:
    """Return the position of the leftmost minimizer for the window at each byte, or -1 if it overruns its text."""
    ngram_size = _gram_length(min_length)
    hashes = np.frombuffer(texts.raw + bytes(min_length - 1), np.uint8).astype(
        np.uint32
    )
    for level in range(ngram_size.bit_length() - 1):
        hashes = (
            hashes[: -(1 << level)] * np.uint32(0x9E3779B1) + hashes[1 << level :]
        ) * np.uint32(0x85EBCA6B)
        hashes ^= hashes >> 15
    minimizers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    current_width = 1
    num_ngrams = min_length - ngram_size + 1
    while current_width < num_ngrams:
        step = min(current_width, num_ngrams - current_width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        current_width = current_width + step
    minimizers &= (1 << 31) - 1
    for start, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        minimizers[max(start, end - min_length) : end] = -1
    return minimizers


def _split_into_pieces(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        anchors = _find_anchors(texts, min_length)
        boundaries = np.flatnonzero(run_starts(anchors))
        valid_runs = np.flatnonzero(anchors[boundaries] >= 0)
        starts = boundaries[valid_runs]
        ends = boundaries[valid_runs + 1] - 1 + min_length
        doc_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        digest = digests(texts.raw, starts, ends)

        is_run_start = run_starts(digest) | run_starts(doc_idx)
        reach = ends[np.roll(is_run_start, -1)] - ends[is_run_start]
        starts = starts[is_run_start]
        ends = ends[is_run_start]
        doc_idx = doc_idx[is_run_start]
        anchor_pos = anchors[starts]
        location = {
            "start": starts - texts.offsets[doc_idx],
            "length": ends - starts,
            "lead": anchor_pos - starts,
            "reach": reach,
        }
        yield append_columns(
            rows.take(doc_idx),
            anchor=digests(
                texts.raw, anchor_pos, anchor_pos + _gram_length(min_length)
            ),
            digest=digest[is_run_start],
            **{name: values.astype(np.int32) for name, values in location.items()},
        )


def _with_bytes(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Extract each piece's `bytes` from the document location given by its `place` column."""

    def extract_piece(data: Column, piece: Column) -> Column:
        content = F.substring(data, piece["start"] + 1, piece["length"]).alias("bytes")
        return F.struct(
            *[
                piece[name].alias(name)
                for name in ("anchor", "digest", "copies", "lead")
            ],
            content,
        )

    pieces_by_doc = pieces.groupBy("place.doc_id", "place.version").agg(
        F.collect_list(
            F.struct(
                "anchor",
                "digest",
                "copies",
                "place.start",
                "place.length",
                "place.lead",
            )
        ).alias("all")
    )
    return (
        docs.select("doc_id", "text")
        .join(
            pieces_by_doc.select(F.struct("*").alias("wanted")),
            document_join_condition("wanted"),
        )
        .select(
            F.inline(
                let(
                    text_bytes(),
                    lambda data: F.transform(
                        "wanted.all", lambda piece: extract_piece(data, piece)
                    ),
                )
            )
        )
    )


def _cover_by_sorting(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's duplicate byte range, which is contiguous because all its windows contain the anchor."""
    ngram_size = _gram_length(min_length)
    for batch in rebatch_by_key(batches, "anchor", _SORT_ROWS):
        pieces, leads = batch["bytes"].to_pylist(), batch["lead"].to_numpy()
        fwd_order, fwd_lcp = sort_suffixes(
            [piece[lead:] for piece, lead in zip(pieces, leads.tolist())]
        )
        bwd_order, bwd_lcp = sort_suffixes(
            [
                piece[lead + ngram_size - 1 :: -1]
                for piece, lead in zip(pieces, leads.tolist())
            ]
        )
        bwd_rank = np.argsort(bwd_order)[fwd_order]

        lengths = np.fromiter(map(len, pieces), np.int32)
        is_duplicate = batch["copies"].to_numpy() > 1
        low = np.where(is_duplicate, 0, lengths)
        high = np.where(is_duplicate, lengths, 0)
        for lead in range(min_length - ngram_size + 1):
            matches = fwd_order[
                _find_bidirectional_matches(
                    fwd_lcp >= min_length - lead, bwd_lcp >= ngram_size + lead, bwd_rank
                )
            ]
            low[matches] = np.minimum(low[matches], leads[matches] - lead)
            high[matches] = np.maximum(
                high[matches], leads[matches] - lead + min_length
            )
        yield append_columns(
            batch.select(["anchor", "digest"]), low=low, high=high
        ).filter(low < high)


def _find_bidirectional_matches(
    fwd_matches_prev: np.ndarray, bwd_matches_prev: np.ndarray, bwd_rank: np.ndarray
) -> np.ndarray:
    """Return the forward suffix array entries that share both a forward and a backward LCP interval with another entry.

    `fwd_matches_prev` and `bwd_matches_prev` flag the entries of each array that are in the same longest common prefix
    (LCP) interval as the previous entry.
    """
    entries = np.flatnonzero(fwd_matches_prev | np.roll(fwd_matches_prev, -1))
    interval_keys = (
        np.cumsum(~fwd_matches_prev[entries]) << 32
        | np.cumsum(~bwd_matches_prev)[bwd_rank[entries]]
    )
    _, group_ids, group_sizes = np.unique(
        interval_keys, return_inverse=True, return_counts=True
    )
    return entries[group_sizes[group_ids] > 1]


def _cover_by_windows(pieces: DataFrame, min_length: int) -> DataFrame:
    """Compute the same ranges as `_cover_by_sorting` for skewed buckets, by exploding and counting their windows."""
    windows = (
        stored(pieces, "crowded-pieces")
        .withColumn(
            "low", F.explode(F.sequence(F.lit(0), F.length("bytes") - min_length))
        )
        .withColumn(
            "window", F.unhex(F.md5(F.substring("bytes", F.col("low") + 1, min_length)))
        )
    )
    duplicate_windows = (
        windows.groupBy("window")
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        windows.join(
            stored(duplicate_windows, "repeated-windows"), "window", "left_semi"
        )
        .groupBy("anchor", "digest")
        .agg(F.min("low").alias("low"), (F.max("low") + min_length).alias("high"))
    )
