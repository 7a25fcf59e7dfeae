"""Substring deduplication using sliding sentence spans.

Spans of consecutive sentences are hashed and joined across the corpus. The first occurrence of a span is kept, and
sentences covered by any later occurrence are removed. A long duplicate passage may start or end mid-sentence, so word
windows are compared as well.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.batches import iter_text_slices, append_columns
from scoreloom.llm.cuts import apply_cuts
from scoreloom.llm.frames import select_identified_docs
from scoreloom.llm.passages import find_repeated_passages
from scoreloom.llm.texts import Spans, digests, run_starts
from scoreloom.session import stored

_SPAN_SCHEMA = (
    "doc_id long, version int, digest long, start int, end int, again boolean"
)
_PHRASE_WORDS = 8


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine which spans are eligible for deduplication.

    A span is eligible if it has at least `sentences` sentences and `min_words` words, or at least `long_words` words in
    fewer sentences. `min_words` excludes spans like "Yes. No. Why?", which repeat by chance. `long_words` catches
    copied passages that consist of one or two long sentences.

    Unpunctuated text, such as a transcript, would form a single sentence that never matches a partial copy. Sentences
    of at least `run_on_words` words are therefore split before the shortest word in each eight-word window, and the
    resulting phrases are treated as sentences.

    Any window of `passage_words` words is also eligible, regardless of sentence boundaries. The whole window is removed
    except for a single first or last word that belongs to an adjacent sentence, since it may match by chance.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    run_on_words: int = 50
    passage_words: int = 50

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("A span needs at least one sentence and one word.")
        if self.run_on_words < _PHRASE_WORDS:
            raise ValueError(
                f"A sentence of fewer than {_PHRASE_WORDS} words cannot be broken into phrases."
            )
        if self.passage_words < _PHRASE_WORDS:
            raise ValueError(f"A passage needs at least {_PHRASE_WORDS} words.")


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate sentence spans and passages from each row's `text` and record their byte ranges in `removed`.

    Spans match if their sentences have the same words, compared by 64-bit digest. The first occurrence, ordered by
    `doc_id` and then position, is kept. A sentence is removed along with its trailing whitespace. Rows with the same id
    tie, so they are not deduplicated against each other. Rows with a null id, null text or empty text are returned
    unchanged. Other columns pass through, except that `removed` is overwritten and `kept` is dropped. Empty input
    returns an empty result.
    """
    spans = find_repeated_spans(docs, rule).drop("first_doc_id")
    deduped = apply_cuts(
        docs, spans.unionByName(find_repeated_passages(docs, rule.passage_words))
    )
    return deduped.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    ).drop("kept")


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return `doc_id`, `version`, `start`, `end` and `first_doc_id` for each span that duplicates an earlier one.

    Consecutive spans that duplicate text in the same document are merged into one range, which takes the `first_doc_id`
    of its first span.
    """
    spans = stored(
        select_identified_docs(docs).mapInArrow(
            partial(_hash_spans, rule), _SPAN_SCHEMA
        ),
        "sentence-spans",
    )
    # For very common spans, partial aggregation reduces the shuffle and adaptive execution splits the skewed join.
    first_seen = (
        spans.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return (
        spans.join(stored(first_seen, "first-spans"), "digest")
        .filter(F.col("again") | (F.col("doc_id") > F.col("first_doc_id")))
        .select("doc_id", "version", "start", "end", "first_doc_id")
    )


def _hash_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        words = texts.words()
        sentences = _split_run_on_sentences(
            texts.sentences(words), words, rule.run_on_words
        )
        first, last = _shortest_runs(sentences, rule)
        doc_idx = sentences.owners[first]
        first_word = sentences.starts[first]
        next_word = sentences.ends[last]
        normalised, positions = texts.single_spaced(words)
        normalised[positions[sentences.ends] - 1] = ord("\n")
        digest = digests(
            normalised.tobytes(), positions[first_word], positions[next_word]
        )

        order = np.argsort(digest, kind="stable")
        seen_in_doc = np.empty(len(order), bool)
        seen_in_doc[order] = ~(run_starts(digest[order]) | run_starts(doc_idx[order]))

        doc_offsets = texts.offsets[doc_idx]
        start = words.starts[first_word] - doc_offsets
        end = (
            np.minimum(
                np.append(words.starts, len(texts.raw))[next_word],
                texts.offsets[doc_idx + 1] - 1,
            )
            - doc_offsets
        )
        # Duplicates within a document are always removed, so merge consecutive ones into one row before the shuffle.
        emit_idx = np.flatnonzero(~seen_in_doc | run_starts(seen_in_doc))
        start = start[emit_idx].astype(np.int32)
        end = np.maximum.reduceat(end, emit_idx).astype(np.int32)
        yield append_columns(
            rows.take(doc_idx[emit_idx]),
            digest=digest[emit_idx],
            start=start,
            end=end,
            again=seen_in_doc[emit_idx],
        )


def _split_run_on_sentences(sentences: Spans, words: Spans, run_on_words: int) -> Spans:
    """Split run-on sentences into phrases. Split points depend only on nearby words, so copies split identically."""
    word_idx = np.flatnonzero(
        np.repeat(sentences.lengths >= run_on_words, sentences.lengths)
    )
    if not len(word_idx):
        return sentences
    ends = sentences.ends[np.searchsorted(sentences.ends, word_idx, "right")]
    windows = np.flatnonzero(word_idx + _PHRASE_WORDS <= ends)
    split_offsets = sliding_window_view(words.lengths[word_idx], _PHRASE_WORDS).argmin(
        axis=1
    )[windows]
    boundaries = np.union1d(
        np.append(sentences.starts, sentences.ends[-1]),
        word_idx[windows] + split_offsets,
    )
    return Spans(
        boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, words.bounds)
    )


def _shortest_runs(sentences: Spans, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    """Return first and last sentence indices of the shortest eligible spans that start or end at each sentence.

    These spans cover every longer span, so hashing them finds the same duplicates as hashing all spans.
    """
    starts = sentences.starts
    ends = sentences.ends
    doc_idx = sentences.owners
    sentence_idx = np.arange(len(starts))
    last_candidates = [
        np.searchsorted(ends, starts + num_words)
        for num_words in (rule.min_words, rule.long_words)
    ]
    first_candidates = [
        np.searchsorted(starts, ends - num_words, "right") - 1
        for num_words in (rule.min_words, rule.long_words)
    ]
    last = np.minimum(
        np.maximum(sentence_idx + rule.sentences - 1, last_candidates[0]),
        last_candidates[1],
    )
    first = np.maximum(
        np.minimum(sentence_idx - rule.sentences + 1, first_candidates[0]),
        first_candidates[1],
    )
    forward = (sentence_idx << 32 | last)[last < sentences.bounds[doc_idx + 1]]
    backward = (first << 32 | sentence_idx)[first >= sentences.bounds[doc_idx]]
    packed_spans = np.sort(np.concatenate([forward, backward]))
    return np.divmod(packed_spans[run_starts(packed_spans)], 1 << 32)
