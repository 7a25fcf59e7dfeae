"""Language-model scoring by online logistic context mixing, in bits per byte.

Five predictors estimate each bit from hashed contexts: the last one to four bytes, and the current word prefix. Their
counts are summed over all training documents. The mixer must learn their weights on unseen text, so a fixed fraction of
the documents is held out and counted only after mixer training. That training runs online in parallel streams, whose
weights are then averaged. The tables have a fixed size, so they can be broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm import context_mixing
from scoreloom.llm.batches import to_list_array, map_texts, iter_text_slices
from scoreloom.llm.context_mixing import BUCKET_SLOTS, Mixer, events_of, predict
from scoreloom.llm.frames import version
from scoreloom.llm.texts import Texts, counts_to_offsets, run_starts
from scoreloom.session import stored

# Counts are shuffled as sparse pages that list only the non-zero slots.
_PAGE_SCHEMA = "page int, slots array<smallint>, counts array<long>"
_PAGE_SLOTS = 1 << 15
_TASKS_PER_SUM = 1024
_MIXER_SHARE = 32
_STREAM_BYTES = 2 << 20
_SLICE_BYTES = 2 << 20
_EVENT_BATCH_SIZE = 4096
_CACHE_BITS = 21
# Safe as a sentinel: five consecutive 0xFF bytes are not valid UTF-8.
_NO_EVENT = 2**64 - 1
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """The predictors' buckets and the mixer's parameters."""

    table_bits: int
    odds: np.ndarray
    mixer: np.ndarray


def train_language_model(docs: DataFrame, table_bits: int = 20) -> LanguageModel:
    """Train on all of `docs`, counting duplicate rows each time. Empty input gives a model of 8 bits per byte.

    The model takes about `54 * 2 ** table_bits` bytes in every Python worker. More bits mean fewer hash collisions.
    """
    if not 8 <= table_bits <= 24:
        raise ValueError("table_bits must be between 8 and 24.")
    hashed_docs = docs.select(F.xxhash64("doc_id", version()).alias("turn"), "text")
    is_holdout = F.pmod("turn", F.lit(_MIXER_SHARE)) == 0
    train_counts = _sum_pages(_count_events(hashed_docs.where(~is_holdout), table_bits))
    holdout_docs = stored(hashed_docs.where(is_holdout), "mixer-texts")
    mixer = _train_mixer(
        holdout_docs, _compute_odds(train_counts, table_bits), table_bits
    )
    all_counts = _sum_pages(
        train_counts.unionByName(_count_events(holdout_docs, table_bits))
    )
    return LanguageModel(table_bits, _compute_odds(all_counts, table_bits), mixer)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `bits`, `bits_per_byte` and `score` (the log10 probability of the whole text) to every row of `docs`.

    Text is normalised to lower-cased words, each with one space, plus an end-of-text byte; a null or empty text is just
    that byte. The score depends only on the text, so duplicates score the same regardless of id. Other columns pass
    through unless they have one of the three output names. Empty input gives an empty result.
    """
    broadcast_odds = docs.sparkSession.sparkContext.broadcast(model.odds)
    cost = map_texts(
        _BitCostScorer(broadcast_odds, Mixer(model.mixer), model.table_bits),
        "bits double, bytes long",
    )
    return docs.withColumn("bits", cost).withColumns(
        {
            "bits": F.col("bits.bits"),
            "bits_per_byte": F.col("bits.bits") / F.col("bits.bytes"),
            "score": -F.col("bits.bits") * math.log10(2),
        }
    )


def _count_events(docs: DataFrame, table_bits: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(_page_count(table_bits) * _PAGE_SLOTS, np.uint32)
        num_buffered = 0
        for _, texts in iter_text_slices(batches, _SLICE_BYTES):
            events = np.concatenate([events_of(chunk)[0] for chunk in texts.portions()])
            events.sort()
            run_offsets = np.flatnonzero(run_starts(events))
            run_lengths = np.diff(run_offsets, append=len(events)).astype(np.uint32)
            for batch_slice in _batch_slices(len(run_offsets)):
                for slots in context_mixing.event_slots(
                    events[run_offsets[batch_slice]], table_bits
                ):
                    np.add.at(table, slots, run_lengths[batch_slice])
            if (num_buffered := num_buffered + len(events)) > 1 << 30:
                yield from _iter_sparse_pages(table)
                table[:], num_buffered = 0, 0
        if num_buffered:
            yield from _iter_sparse_pages(table)

    return docs.select("text").mapInArrow(count_partition, _PAGE_SCHEMA)


def _iter_sparse_pages(
    table: np.ndarray, first_page: int = 0
) -> Iterator[pa.RecordBatch]:
    pages = table.reshape(-1, _PAGE_SLOTS)
    for start in range(0, len(pages), 64):
        chunk = pages[start : start + 64]
        nonzero = np.flatnonzero(chunk > 0)
        page_indices, sizes = np.unique(nonzero // _PAGE_SLOTS, return_counts=True)
        yield pa.record_batch(
            {
                "page": (first_page + start + page_indices).astype(np.int32),
                "slots": to_list_array(
                    (nonzero % _PAGE_SLOTS).astype(np.int16), counts_to_offsets(sizes)
                ),
                "counts": to_list_array(
                    chunk.ravel()[nonzero].astype(np.int64), counts_to_offsets(sizes)
                ),
            }
        )


def _sum_pages(pages: DataFrame) -> DataFrame:
    """Sum counts to one row per page. Aggregates in two stages so no task has to read a page from every other task."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["page"].to_pylist(), batch["slots"], batch["counts"])
        )
        for page, page_rows in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(_PAGE_SLOTS, np.int64)
            for _, slots, counts in page_rows:
                total[slots.values.to_numpy()] += counts.values.to_numpy()
            yield from _iter_sparse_pages(total, page)

    salted = pages.withColumn(
        "branch", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    partial_sums = (
        salted.repartition("page", "branch")
        .sortWithinPartitions("page")
        .mapInArrow(merge, _PAGE_SCHEMA)
    )
    sums = (
        partial_sums.repartition("page")
        .sortWithinPartitions("page")
        .mapInArrow(merge, _PAGE_SCHEMA)
    )
    return stored(sums, "context-counts")


def _compute_odds(pages: DataFrame, table_bits: int) -> np.ndarray:
    def counts_to_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_odds = []
            for slots, counts in zip(batch["slots"], batch["counts"]):
                dense = np.bincount(
                    slots.values.to_numpy(), counts.values.to_numpy(), _PAGE_SLOTS
                )
                page_odds.append(context_mixing.bucket_odds(dense).tobytes())
            yield pa.record_batch(
                {"page": batch["page"], "odds": pa.array(page_odds, pa.binary())}
            )

    odds = np.zeros((_page_count(table_bits), _PAGE_SLOTS), np.int16)
    for page, odds_bytes in pages.mapInArrow(
        counts_to_odds, "page int, odds binary"
    ).collect():
        odds[page] = np.frombuffer(odds_bytes, np.int16)
    return odds.ravel()


def _train_mixer(docs: DataFrame, odds: np.ndarray, table_bits: int) -> np.ndarray:
    """Train one mixer per document stream with AdaGrad and average them, weighted by summed squared gradients."""
    broadcast_odds = docs.sparkSession.sparkContext.broadcast(odds)

    def train_stream(stream: pa.Table) -> pa.Table:
        mixer = Mixer.untrained()
        grad_sq_sum = np.zeros_like(mixer.parameters)
        batch_size = 64
        for _, texts in iter_text_slices(
            stream.sort_by("turn").combine_chunks().to_batches()
        ):
            events = np.random.default_rng(0).permutation(events_of(texts)[0])
            while len(events):
                grad = mixer.gradient(
                    predict(events[:batch_size], broadcast_odds.value, table_bits)
                )
                grad_sq_sum += grad * grad
                mixer.parameters[:] -= _LEARNING_RATE * grad / np.sqrt(1 + grad_sq_sum)
                events = events[batch_size:]
                batch_size = min(batch_size + 16, _EVENT_BATCH_SIZE)
        updated = np.flatnonzero(grad_sq_sum)
        return pa.table(
            {
                "parameter": updated,
                "value": mixer.parameters[updated],
                "effort": grad_sq_sum[updated],
            }
        )

    num_streams = (
        1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _STREAM_BYTES
    )
    averaged = (
        docs.dropDuplicates(["turn"])
        .withColumn("stream", F.pmod(F.hash("turn"), F.lit(num_streams)))
        .groupBy("stream")
        .applyInArrow(train_stream, "parameter long, value float, effort float")
        .groupBy("parameter")
        .agg((F.sum(F.col("value") * F.col("effort")) / F.sum("effort")).alias("value"))
        .toArrow()
    )
    broadcast_odds.destroy()
    parameters = Mixer.untrained().parameters
    parameters[averaged["parameter"].to_numpy()] = averaged["value"].to_numpy()
    return parameters


class _BitCostScorer:
    """Sums each text's cost in bits. Most events recur, so each task keeps their costs in a direct-mapped cache."""

    def __init__(self, odds: Broadcast, mixer: Mixer, table_bits: int) -> None:
        self.odds = odds
        self.mixer = mixer
        self.table_bits = table_bits

    @cached_property
    def _memory(self) -> np.ndarray:
        return np.full(
            1 << _CACHE_BITS,
            np.array((_NO_EVENT, 0), [("event", np.uint64), ("cost", np.float64)]),
        )

    def __call__(self, texts: Texts) -> pa.Array:
        bits, sizes = [], []
        for events, offsets in map(events_of, texts.portions()):
            bits.append(np.add.reduceat(self._costs(events), offsets[:-1]))
            sizes.append(np.diff(offsets))
        return pa.StructArray.from_arrays(
            [np.concatenate(bits), np.concatenate(sizes)], ["bits", "bytes"]
        )

    def _costs(self, events: np.ndarray) -> np.ndarray:
        cache_slots = (events * np.uint64(0xD6E8FEB86659FD93) >> 64 - _CACHE_BITS).view(
            np.int64
        )
        cached = self._memory.take(cache_slots)
        if len(misses := np.flatnonzero(cached["event"] != events)):
            codes, uniques = pd.factorize(events[misses])
            costs = [
                self.mixer.cost(
                    predict(uniques[batch], self.odds.value, self.table_bits)
                )
                for batch in _batch_slices(len(uniques))
            ]
            cached["event"][misses], cached["cost"][misses] = (
                uniques[codes],
                np.concatenate(costs)[codes],
            )
            self._memory[cache_slots[misses]] = cached[misses]
        return cached["cost"]


def _page_count(table_bits: int) -> int:
    return math.ceil(
        context_mixing.table_bounds(table_bits)[-1] * BUCKET_SLOTS / _PAGE_SLOTS
    )


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _EVENT_BATCH_SIZE)
        for start in range(0, count, _EVENT_BATCH_SIZE)
    ]
