"""Mixing sources to target weights, in blocks of a fixed number of tokens; a token here is a word.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard samples its
slot count per source from a multinomial. A per-source index permutation, reseeded each epoch, maps the source's n-th
slot to a block index, which is the join key between blocks and slots. Planning uses only document sizes; texts are
joined only when blocks or excerpts are requested.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.batches import map_texts
from scoreloom.llm.frames import fetch_documents, let, version
from scoreloom.llm.texts import counts_to_offsets, splitmix64
from scoreloom.session import stored

_SHARDS_PER_TASK = 64
_SLOT_SCHEMA = "shard long, slot long, origin struct<source: string>, epoch long, block long, words long"


@dataclass(frozen=True)
class Recipe:
    """Mix settings. The target size is `volume` times the corpus word count, capped at `max_epochs` per source."""

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The volume may not be negative, and epochs, blocks and shards need a size."
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: each source's target, each document's offset in its source, and the block in each slot."""

    recipe: Recipe
    sources: DataFrame
    documents: DataFrame
    slots: DataFrame

    def pieces(self) -> DataFrame:
        """Return the document word spans, [`start`, `end`), assigned to each `shard` and `slot`."""
        size = F.col("size")
        offset = F.col("offset")
        block_words = self.recipe.block_words
        blocks = F.expr(
            f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
        )
        start = F.col("block") * block_words - offset
        return (
            self.documents.filter(size > 0)
            .withColumn("block", F.explode(blocks))
            .join(self.slots, ["origin", "block"])
            .withColumns(
                {
                    "start": F.greatest(start, F.lit(0)),
                    "end": F.least(start + F.col("words"), size),
                }
            )
            .filter(F.col("start") < F.col("end"))
        )

    def report(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, source `target`, words `taken` and `source`."""
        key_cols = ["origin", "offset", "doc_id", "version", "size"]
        span_sizes = self.pieces().select(
            *key_cols, (F.col("end") - F.col("start")).alias("taken")
        )
        return (
            span_sizes.unionByName(
                self.documents.select(*key_cols, F.lit(0).alias("taken"))
            )
            .groupBy(key_cols)
            .agg(F.sum("taken").alias("taken"))
            .join(self.sources, "origin")
            .select("doc_id", "size", "source_size", "target", "taken", "origin.source")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as one row per block: `shard`, `slot`, `source`, `epoch`, `block`, `tokens` and `doc_ids`."""
        spans = _group_by_document(
            self.pieces(),
            "shard",
            "slot",
            "origin",
            "epoch",
            "block",
            "offset",
            "start",
            "end",
        )

        def attach_tokens(tokens: Column) -> Column:
            return F.transform(
                "all", lambda span: span.withField("tokens", _slice(tokens, span))
            )

        tokens = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "tokens"))
        )
        return (
            fetch_documents(docs.select("doc_id", "text"), spans)
            .select("doc_id", F.inline(let(tokens, attach_tokens)))
            .groupBy("shard", "slot", "origin.source", "epoch", "block")
            .agg(
                F.flatten(sorted_spans["tokens"]).alias("tokens"),
                sorted_spans["doc_id"].alias("doc_ids"),
            )
        )

    def excerpts(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of `docs`, one per document and epoch, with `text` limited to that epoch's spans."""
        by_epoch = (
            self.pieces()
            .groupBy("doc_id", "version", "size", "epoch")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"),
                (F.sum(F.col("end") - F.col("start")) == F.col("size")).alias("whole"),
            )
        )

        def build_excerpt(selection: Column) -> Column:
            spaced_words = F.regexp_extract_all(
                "text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), 0
            )
            selected = let(
                spaced_words,
                lambda words: F.flatten(
                    F.transform(selection["ranges"], lambda span: _slice(words, span))
                ),
            )
            return F.when(selection["whole"], F.col("text")).otherwise(
                F.array_join(selected, "")
            )

        fetched = fetch_documents(docs, _group_by_document(by_epoch, "ranges", "whole"))
        return fetched.select(
            "row.*", F.explode(F.transform("all", build_excerpt)).alias("text")
        )


def plan_mix(docs: DataFrame, weights: DataFrame, recipe: Recipe = Recipe()) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `text`, `source`) by `weights` (`source`, `weight`).

    The volume is allocated by weight; what a source cannot supply within `max_epochs` is redistributed to the others.
    Each source then meets its target exactly, rounded to a word. The plan is deterministic given the rows and the seed.

    A null source is treated as a separate source, and sources without a positive weight contribute nothing. Null and
    empty texts have size 0. Rows are deduplicated by id and text, keeping the minimum source, and a null id is treated
    like any other id. Other columns are ignored; empty input gives an empty mix.
    """
    word_count = map_texts(lambda texts: pa.array(texts.words().counts), "long")
    doc_sizes = stored(
        docs.select(
            "doc_id", version().alias("version"), "source", word_count.alias("size")
        )
        .groupBy("doc_id", "version", "size")
        .agg(F.struct(F.min("source").alias("source")).alias("origin")),
        "document-sizes",
    )
    sources = _compute_source_targets(doc_sizes, weights, recipe)
    return MixPlan(
        recipe,
        sources,
        _with_source_offsets(doc_sizes, recipe.seed),
        _assign_slots(sources, recipe),
    )


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)`, without materialising the permutation.

    Uses a Feistel network on the next even number of bits, cycle-walking until the result is in range.
    """
    result = indices.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(result))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_idx in range(6):
            left, right = (
                right,
                left ^ splitmix64(right ^ keys[pending], round_idx) & mask,
            )
        result[pending] = left << bits | right
        pending = pending[result[pending].view(np.int64) >= sizes[pending]]
    return result.view(np.int64)


def _group_by_document(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct(*columns)).alias("all")
    )


def _slice(words: Column, span: Column) -> Column:
    """Return the words in `span`. Inside a lambda, Spark's built-in `slice` would copy the whole array per span."""
    return F.transform(
        F.sequence(span["start"], span["end"] - 1),
        lambda index: F.get(words, index.cast("int")),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, recipe: Recipe
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit of weight until uncapped sources cover the shortfall."""
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stored(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))),
        "sources",
    )
    cap = F.col("source_size") * recipe.max_epochs
    scale = 0.0
    prev_num_capped = None
    while True:
        is_capped = F.col("weight") * scale > cap
        total, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(F.col("weight") * scale, cap))
        scale = max((total * recipe.volume - capped_words) / uncapped_weight, scale)
        prev_num_capped = num_capped


def _with_source_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's `offset` in its source. Running sums use hash ranges to avoid windowing a whole source."""
    range_bits = min(max(doc_sizes.count().bit_length() // 2, 1), 20)
    hashed = doc_sizes.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "version"))
    hashed = hashed.withColumn("range", F.shiftright("turn", 64 - range_bits))
    range_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("range")
    ) - F.col("words")
    ranges = (
        hashed.groupBy("origin", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", range_offset)
    )
    range_window = Window.partitionBy("origin", "range").orderBy(
        "turn", "doc_id", "version", "size"
    )
    offset = F.col("before") + F.sum("size").over(range_window) - F.col("size")
    doc_offsets = hashed.join(ranges, ["origin", "range"]).select(
        *doc_sizes.columns, offset.alias("offset")
    )
    return stored(doc_offsets, "document-offsets")


def _assign_slots(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Split each source's draws evenly across tasks that each fill some shards, avoiding a global assignment step."""
    block_words = recipe.block_words
    quotas = (
        sources.withColumn("quota", F.round("target").cast("long"))
        .filter(F.col("quota") > 0)
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "last_epoch",
            F.expr(f"(quota % source_size + {block_words - 1}) div {block_words}"),
        )
        .withColumn("draws", F.expr("quota div source_size * blocks + last_epoch"))
        .withColumn("key", F.xxhash64(F.lit(recipe.seed), "origin"))
    )
    num_shards = max(
        math.ceil((quotas.agg(F.sum("draws")).first()[0] or 0) / recipe.shard_blocks), 1
    )
    num_tasks = math.ceil(num_shards / _SHARDS_PER_TASK)
    num_parts_sql = f"least(draws, {num_tasks})"

    def fill_task_shards(allocations: pa.Table) -> pa.Table:
        return _fill_shards(
            allocations.sort_by("key"), math.ceil(num_shards / num_tasks), recipe
        )

    task_allocations = quotas.withColumn(
        "part", F.explode(F.expr(f"sequence(0, {num_parts_sql} - 1)"))
    ).withColumns(
        {
            "task": F.expr(
                f"(part * {num_tasks} div {num_parts_sql} + pmod(key, {num_tasks})) % {num_tasks}"
            ),
            "first": F.expr(f"draws * part div {num_parts_sql}"),
            "after": F.expr(f"draws * (part + 1) div {num_parts_sql}"),
        }
    )
    return stored(
        task_allocations.groupBy("task").applyInArrow(fill_task_shards, _SLOT_SCHEMA),
        "slots",
    )


def _fill_shards(allocations: pa.Table, num_shards: int, recipe: Recipe) -> pa.Table:
    task = allocations["task"][0].as_py()
    first = allocations["first"].to_numpy()
    draw_counts = allocations["after"].to_numpy() - first
    shard_sizes = np.diff(draw_counts.sum() * np.arange(num_shards + 1) // num_shards)
    source = _draw_sources(
        draw_counts, shard_sizes, np.random.default_rng([recipe.seed % 2**32, task])
    )
    draw = np.empty(len(source), np.int64)
    draw[np.argsort(source, kind="stable")] = np.arange(len(source)) + np.repeat(
        first - counts_to_offsets(draw_counts)[:-1], draw_counts
    )

    size, num_blocks, quota, key = (
        allocations[name].to_numpy()[source]
        for name in ("source_size", "blocks", "quota", "key")
    )
    epoch, position = np.divmod(draw, num_blocks)
    # A source's partial block stays last in each epoch, and its final draw is truncated to the quota.
    is_full = position < size // recipe.block_words
    block = position.copy()
    block[is_full] = permute_indices(
        position[is_full],
        size[is_full] // recipe.block_words,
        (splitmix64(key) + splitmix64(epoch, 1))[is_full],
    )
    words = np.minimum(
        np.minimum(size, quota - epoch * size) - position * recipe.block_words,
        recipe.block_words,
    )
    return pa.table(
        {
            "shard": task * num_shards + np.repeat(np.arange(num_shards), shard_sizes),
            "slot": np.arange(len(source))
            - np.repeat(counts_to_offsets(shard_sizes)[:-1], shard_sizes),
            "origin": allocations["origin"].take(source),
            "epoch": epoch,
            "block": block,
            "words": words,
        }
    )


def _draw_sources(
    draw_counts: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample each slot's source. Per-shard counts are multinomial over the remaining draws, so totals are exact."""
    shards, remaining = [], draw_counts.copy()
    for size in shard_sizes:
        prev_remaining = remaining.copy()
        while unfilled := size - (prev_remaining - remaining).sum():
            remaining -= np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
        shards.append(
            rng.permutation(
                np.repeat(np.arange(len(draw_counts)), prev_remaining - remaining)
            )
        )
    return np.concatenate(shards)
