"""Corpus operators with production settings. Each query takes a Spark session and a folder of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm import (
    bpe,
    language_model,
    mixing,
    neighbours,
    quality,
    simhash,
    toxicity,
    unigram,
)
from scoreloom.llm.cuts import text_bytes
from scoreloom.llm.sentence_dedup import remove_repeated_sentences
from scoreloom.llm.suffix_dedup import remove_repeated_bytes
from scoreloom.operators.skew import GroupOrdering

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
RECIPE = mixing.Recipe(volume=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.7
VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(folder: str | None = None) -> str:
    """Return the path to the production vocabulary in `folder`, which defaults to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY}.")
    return os.path.join(folder, VOCABULARY)


def production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan the production mix, assigning `SOURCE_WEIGHTS` round-robin to sources sorted by name, nulls last."""
    sources = docs.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    weight_idx = (F.col("position") - 1) % len(SOURCE_WEIGHTS)
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), weight_idx.cast("int")).alias("weight")
    return mixing.plan_mix(
        docs,
        GroupOrdering([], ["unnamed", "source"])
        .numbered(sources)
        .select("source", weight),
        RECIPE,
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a context-mixing model and a unigram baseline, both trained on a 90% split."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", _is_held_out(10, 0).alias("held_out"), "text"
    )
    train_docs = docs.filter(~F.col("held_out"))
    scored = language_model.score_documents(
        docs, language_model.train_language_model(train_docs)
    )
    return unigram.unigram_scores(scored, unigram.count_tokens(train_docs)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits",
        "bits_per_byte",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen sentence spans from each document and report the number of bytes and ranges removed."""
    deduped = remove_repeated_sentences(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "text",
        _removed_bytes().alias("n_removed"),
        _removed_range_count().alias("n_spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a weakly supervised quality classifier and flag whether to keep it."""
    docs = read_table(spark, folder, "documents")
    return quality.classify_quality(docs, quality.train_quality_model(docs)).select(
        "doc_id", "score", "keep"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the production mix samples from each document."""
    return production_mix(read_table(spark, folder, "documents")).report()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences, training on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(3, 1)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's remaining `text` with removal statistics.

    If a removal splits a UTF-8 character, its remaining bytes become U+FFFD in `text`. The counts and digest are
    computed on the raw bytes.
    """
    return remove_repeated_bytes(
        read_table(spark, folder, "documents").select("doc_id", "text"), 400
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        _removed_bytes().alias("n_removed"),
        _removed_range_count().alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose `vec_id` is a multiple of 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    return bpe.encode_documents(
        read_table(spark, folder, "documents"), vocabulary_file(), decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _removed_bytes() -> Column:
    return F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _removed_range_count() -> Column:
    return F.size("removed").cast("long")
