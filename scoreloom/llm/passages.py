"""Detect all repeated word windows, regardless of sentence boundaries.

Emitting one row per window would produce several times the corpus size. Instead, each window selects an *anchor*, its
n-gram with the minimum hash (a minimizer), and adjacent windows with the same anchor are merged into a *piece*.
Identical windows select identical anchors, so a piece with a unique anchor contains no duplicates, and a piece that
matches an earlier one is a duplicate in full. Only the remaining pieces, mostly at the boundaries of copied passages,
are compared window by window.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.batches import iter_text_slices, append_columns
from scoreloom.llm.cuts import text_bytes
from scoreloom.llm.frames import select_identified_docs, let
from scoreloom.llm.texts import Texts, digests, run_starts, splitmix64
from scoreloom.session import stored

# The `lead` bytes before `start` and `trail` bytes after `end` are part of the piece but are excluded from removal.
_PIECE_SCHEMA = "doc_id long, version int, anchor long, digest long, start int, end int, lead int, trail int, again boolean"
_WINDOW_SCHEMA = "doc_id long, version int, digest long, start int, end int"
_RANGE_COLUMNS = ("doc_id", "version", "start", "end")


def find_repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """Return byte ranges (`doc_id`, `version`, `start`, `end`) covering all previously seen `length`-word windows.

    A window's first or last word is excluded if a sentence boundary separates it from the rest, because sentences often
    start or end with the same word by chance. Windows are compared by 64-bit digest. Rows with the same id tie for
    first occurrence.
    """
    pieces = stored(
        select_identified_docs(docs).mapInArrow(
            partial(_split_into_pieces, length), _PIECE_SCHEMA
        ),
        "passage-pieces",
    )
    first_in_doc = pieces.filter(~F.col("again"))
    candidates = stored(
        first_in_doc.join(_find_shared_anchors(first_in_doc), "anchor", "left_semi"),
        "shared-pieces",
    )
    first_doc_id = F.min("doc_id").alias("first_doc_id")
    is_duplicate = F.col("doc_id") > F.col("first_doc_id")
    distinct_pieces = stored(
        candidates.groupBy("anchor", "digest").agg(first_doc_id), "distinct-pieces"
    )
    ranked = stored(
        candidates.join(distinct_pieces, ["anchor", "digest"]).drop("digest"),
        "ranked-pieces",
    )

    unresolved = ranked.filter(~is_duplicate).join(
        _find_shared_anchors(distinct_pieces), "anchor", "left_semi"
    )
    windows = stored(
        _extract_piece_text(docs, unresolved).mapInArrow(
            partial(_hash_windows, length), _WINDOW_SCHEMA
        ),
        "windows",
    )
    first_seen = (
        windows.groupBy("digest")
        .agg(first_doc_id, F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        pieces.filter("again")
        .select(*_RANGE_COLUMNS)
        .union(ranked.filter(is_duplicate).select(*_RANGE_COLUMNS))
        .union(
            windows.join(stored(first_seen, "first-windows"), "digest")
            .filter(is_duplicate)
            .select(*_RANGE_COLUMNS)
        )
    )


def _find_shared_anchors(pieces: DataFrame) -> DataFrame:
    return stored(
        pieces.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor"),
        "shared-anchors",
    )


def _extract_piece_text(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the `text` of each piece and its `offset` in the document."""

    def extract_piece(data: Column, piece: Column) -> Column:
        content = F.substring(data, piece["start"] + 1, piece["end"] - piece["start"])
        return F.struct(piece["start"].alias("offset"), content.alias("text"))

    full_range = F.expr("struct(start - lead AS start, end + trail AS end)")
    ranges_by_doc = pieces.groupBy("doc_id", "version").agg(
        F.collect_set(full_range).alias("wanted")
    )
    excerpts = let(
        text_bytes(),
        lambda data: F.transform("wanted", lambda piece: extract_piece(data, piece)),
    )
    return (
        select_identified_docs(docs)
        .join(stored(ranges_by_doc, "wanted-pieces"), ["doc_id", "version"])
        .select("doc_id", "version", F.inline(excerpts))
    )


class _Windows:
    """The text index, digest, anchor and removable byte range of every `length`-word window, in text order."""

    def __init__(self, texts: Texts, length: int) -> None:
        words = texts.words()
        hashes = texts.feature_hashes(words)
        long_words = np.flatnonzero(words.lengths > 16)
        # Rehash long words in full, because the fast feature hash skips their middle bytes.
        hashes[long_words] = digests(
            texts.raw, words.starts[long_words], words.ends[long_words]
        ).view(np.uint64)
        doc_idx = words.owners
        first = np.flatnonzero(
            np.arange(len(hashes)) + length <= words.bounds[doc_idx + 1]
        )
        self.owners = doc_idx[first]
        self.digests = _sliding_reduce(hashes, length, _combine_hashes)[first]

        ngram_size = length // 4
        ngrams = _sliding_reduce(hashes, ngram_size, _combine_hashes)
        minimizers = _sliding_reduce(
            ngrams << 32 | np.arange(len(ngrams), dtype=np.uint64),
            length - ngram_size + 1,
            np.minimum,
        )
        self.anchor_places = minimizers[first] & (1 << 32) - 1
        self.anchors = ngrams[self.anchor_places]

        is_sentence_start = np.zeros(len(hashes), bool)
        is_sentence_start[texts.sentences(words).starts] = True
        doc_offsets = texts.offsets[doc_idx]
        last = first + length - 1
        next_starts = np.minimum(
            np.append(words.starts, len(texts.raw))[1:], texts.offsets[doc_idx + 1] - 1
        )
        starts = (words.starts - doc_offsets).astype(np.int32)
        ends = (next_starts - doc_offsets).astype(np.int32)
        self.starts = starts[first + is_sentence_start[first + 1]]
        self.ends = ends[last - is_sentence_start[last]]
        self.leads, self.trails = self.starts - starts[first], ends[last] - self.ends


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. The two ranges in the last step may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(left * np.uint64(0xD6E8FEB86659FD93) + right)


def _split_into_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        windows = _Windows(texts, length)
        order = np.argsort(windows.digests, kind="stable")
        seen_in_doc = np.empty(len(order), bool)
        seen_in_doc[order] = ~(
            run_starts(windows.digests[order]) | run_starts(windows.owners[order])
        )

        # Duplicates within a document are always removed, so merge consecutive ones into a single row.
        is_piece_start = (
            run_starts(seen_in_doc) | run_starts(windows.anchor_places) & ~seen_in_doc
        )
        first = np.flatnonzero(is_piece_start)
        last = np.flatnonzero(np.roll(is_piece_start, -1))
        # A piece's first and last windows both contain its anchor, so together they cover all of its words.
        digest = _combine_hashes(
            _combine_hashes(windows.digests[first], windows.digests[last]),
            (last - first).view(np.uint64),
        )
        yield append_columns(
            rows.take(windows.owners[first]),
            anchor=windows.anchors[first].view(np.int64),
            digest=digest.view(np.int64),
            start=windows.starts[first],
            end=windows.ends[last],
            lead=windows.leads[first],
            trail=windows.trails[last],
            again=seen_in_doc[first],
        )


def _hash_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        windows = _Windows(texts, length)
        offsets = rows["offset"].to_numpy()[windows.owners]
        yield append_columns(
            rows.drop_columns("offset").take(windows.owners),
            digest=windows.digests.view(np.int64),
            start=offsets + windows.starts,
            end=offsets + windows.ends,
        )
