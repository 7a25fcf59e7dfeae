"""Exact corpus token counts and the unigram score used as a baseline for language models."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.batches import to_list_array, map_texts, iter_text_slices
from scoreloom.llm.frames import pack_other_columns
from scoreloom.llm.texts import Texts, counts_to_offsets
from scoreloom.session import stored

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

_SLICE_BYTES = 8 << 20
_MAX_FREQUENT_BYTES = 32
_OUTPUT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the `count` of each `token` in `docs`. Tokens are ASCII-lowercased words plus one `END` per row."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_tokens(texts).values for _, texts in iter_text_slices([batch])]
            tokens, counts = (
                pa.chunked_array([*words, [END] * len(batch)], pa.string())
                .value_counts()
                .flatten()
            )
            yield pa.record_batch({"token": tokens, "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_per_batch, "token string, count long"
    )
    return stored(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )


def unigram_scores(
    docs: DataFrame,
    counts: DataFrame,
    smoothing: float = 0.1,
    max_frequent: int = 600_000,
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `train_tokens` and `base_score` to each row of `docs`, and drop `text`.

    `base_score` is the log10 probability of the row's tokens under `counts` with additive smoothing, where all
    out-of-vocabulary words share one extra entry. Up to `max_frequent` short, frequent words are looked up in a
    broadcast table and the rest are joined. The result does not depend on `max_frequent`.
    """
    is_short = F.octet_length("token") <= _MAX_FREQUENT_BYTES
    log2_buckets = (
        counts.groupBy((F.length(F.bin("count")) - 1).alias("octave"))
        .agg(
            F.count("*").alias("distinct"),
            F.count_if(is_short).alias("short"),
            F.sum("count").alias("tokens"),
            F.sum(F.when(F.col("token") == END, F.col("count")).otherwise(0)).alias(
                "ends"
            ),
        )
        .collect()
    )
    total_tokens, vocab_size, end_count = (
        sum(row[name] for row in log2_buckets)
        for name in ("tokens", "distinct", "ends")
    )
    broadcast_sizes = (
        sum(row["short"] for row in log2_buckets if row["octave"] >= min_bucket)
        for min_bucket in range(63)
    )
    min_count = next(
        1 << min_bucket
        for min_bucket, n_words in enumerate(broadcast_sizes)
        if n_words <= max_frequent
    )
    frequent = counts.filter(is_short & (F.col("count") >= min_count)).toArrow()

    lookup = map_texts(
        partial(
            _lookup_frequent_words,
            docs.sparkSession.sparkContext.broadcast(frequent),
            smoothing,
        ),
        "words long, known long, weight double, rare array<string>",
        _SLICE_BYTES,
    )
    doc_stats = docs.select(
        pack_other_columns(docs, "text", *_OUTPUT_COLUMNS), lookup.alias("found")
    )
    doc_stats = stored(
        doc_stats.select(
            "row", "found.*", F.monotonically_increasing_id().alias("row_id")
        ),
        "looked-up",
    )
    rare_stats = (
        doc_stats.select("row_id", F.explode("rare").alias("token"))
        .join(counts, "token", "left")
        .groupBy("row_id")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(
                F.log10(F.coalesce("count", F.lit(0)) + smoothing).cast(
                    "decimal(18, 15)"
                )
            ).alias("rare_weight"),
        )
    )
    log_count_sum = (
        F.col("weight")
        + F.coalesce("rare_weight", F.lit(0))
        + float(np.log10(end_count + smoothing))
    )
    n_tokens = F.col("words") + 1
    return doc_stats.join(rare_stats, "row_id", "left").select(
        "row.*",
        n_tokens.alias("n_tokens"),
        (
            F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(end_count > 0)
        ).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - n_tokens * float(np.log10(total_tokens + smoothing * (vocab_size + 1)))
        ).alias("base_score"),
    )


def _lookup_frequent_words(
    frequent: Broadcast, smoothing: float, texts: Texts
) -> pa.Array:
    """Look up all chunks' tokens in `frequent` at once, because Arrow rebuilds its hash table on every call."""
    tokens = pa.chunked_array(map(_tokens, texts.portions()))
    vocab_idx = (
        pc.index_in(pc.list_flatten(tokens), frequent.value["token"])
        .fill_null(-1)
        .to_numpy()
    )
    log_counts = np.append(np.log10(frequent.value["count"].to_numpy() + smoothing), 0)
    results = []
    for chunk, chunk_vocab_idx in zip(
        tokens.chunks,
        np.split(vocab_idx, np.cumsum([len(chunk.values) for chunk in tokens.chunks])),
    ):
        offsets = chunk.offsets.to_numpy().astype(np.int64)
        is_rare = chunk_vocab_idx < 0
        rare_offsets = counts_to_offsets(is_rare)[offsets]
        columns = {
            "words": np.diff(offsets),
            "known": np.diff(offsets - rare_offsets),
            "weight": np.bincount(
                chunk.value_parent_indices(), log_counts[chunk_vocab_idx], len(chunk)
            ).astype(np.float64),
            "rare": to_list_array(chunk.values.filter(is_rare), rare_offsets),
        }
        results.append(pa.record_batch(columns).to_struct_array())
    return pa.concat_arrays(results)


def _tokens(texts: Texts) -> pa.ListArray:
    words = texts.words()
    return to_list_array(
        texts.lower().word_strings(words).cast(pa.string()), words.bounds
    )
