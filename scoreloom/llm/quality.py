"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. A label model estimates each heuristic's accuracy from corpus-wide vote
pattern counts (see `labellers`). Its posteriors are used to train a logistic regression scorer on hashed words, word
shapes and repetition distances. The scorer gives a continuous score, even where the heuristics abstain.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.batches import to_list_array, map_texts, iter_text_slices
from scoreloom.llm.descent import minimise_adam, logistic
from scoreloom.llm.frames import sample_by_hash, version
from scoreloom.llm.labellers import LABELLERS, Labeller, LabelModel, TextProfile
from scoreloom.llm.texts import Texts, splitmix64

_FEATURES = 1 << 16
_SHARD_DOCS = 2500
# Smoothing term added to the word count when normalising features, so that very short texts score near the bias.
_PADDING_WORDS = 4
_L2_PENALTY = 2e-6


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the scorer's weights: one per hashed feature, followed by the bias."""

    labels: LabelModel
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that `text` is high quality, or 0 if it has no words."""
        return map_texts(partial(_score, self.weights), "double")


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_train_docs: int = 20_000,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the scorer on a sample of about `max_train_docs`.

    Documents are never collected to the driver, only their vote patterns (at most `3 ** len(labellers)`). The scorer is
    fitted per shard and the resulting weights are averaged.
    """
    patterns = sorted(
        docs.groupBy(map_texts(partial(_vote_lists, labellers), "array<tinyint>"))
        .count()
        .collect()
    )
    counts = np.array([count for _, count in patterns], np.int64)
    label_model = LabelModel.fit(
        np.array([votes for votes, _ in patterns]).reshape(-1, len(labellers)), counts
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "feature": np.arange(_FEATURES + 1),
                "weight": _fit_scorer(shard, labellers, label_model),
            }
        )

    num_docs = int(counts.sum())
    num_shards = max(math.ceil(min(num_docs, max_train_docs) / _SHARD_DOCS), 1)
    keyed_docs = docs.select(F.xxhash64("doc_id", version()).alias("turn"), "text")
    avg_weights = (
        sample_by_hash(keyed_docs, F.col("turn"), num_docs, max_train_docs)
        .dropDuplicates(["turn"])
        .withColumn("shard", F.pmod("turn", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg(F.avg("weight").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(_FEATURES + 1, np.float32)
    weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(label_model, weights)


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a quality `score` from 0 to 1 and a `keep` flag that is true when the score is at least `threshold`.

    Null and empty texts score 0. Each row is scored independently on its full text, so duplicate rows and null ids need
    no special handling. Existing `score` and `keep` columns are overwritten and all others pass through. Empty input
    returns an empty result.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "keep", F.col("score") >= threshold
    )


def filter_by_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Train a quality model on `docs` and return the rows that score at least `threshold`, unchanged."""
    return docs.filter(train_quality_model(docs).score() >= threshold)


def _vote_matrix(labellers: Sequence[Labeller], profile: TextProfile) -> np.ndarray:
    return np.stack([labeller.votes(profile) for labeller in labellers], axis=1)


def _vote_lists(labellers: Sequence[Labeller], texts: Texts) -> pa.Array:
    return to_list_array(
        _vote_matrix(labellers, TextProfile(texts)).ravel(),
        np.arange(len(texts) + 1) * len(labellers),
    )


def _hash_features(profile: TextProfile) -> list[np.ndarray]:
    """Return three hashed feature indices per word: the word itself, its shape and its repetition distance."""
    repetition = np.minimum(np.frexp(profile.word_gaps)[1], 5) * 2 + (
        profile.phrase_gaps > 0
    )
    hashes = (
        profile.hashes,
        splitmix64(profile.shapes(), 1),
        splitmix64(repetition, 2),
    )
    return [(values & np.uint64(_FEATURES - 1)).view(np.int64) for values in hashes]


def _fit_scorer(
    shard: pa.Table, labellers: Sequence[Labeller], label_model: LabelModel
) -> np.ndarray:
    """Fit a logistic regression on soft labels, using a sparse matrix with one row per document in the shard."""
    chunks, num_docs = [], 0
    for _, texts in iter_text_slices(
        shard.sort_by("turn").combine_chunks().to_batches()
    ):
        profile = TextProfile(texts)
        flat_idx, counts = np.unique(
            profile.owners * _FEATURES + np.stack(_hash_features(profile)),
            return_counts=True,
        )
        doc_idx, features = np.divmod(flat_idx, _FEATURES)
        freqs = counts / (profile.words.counts[doc_idx] + _PADDING_WORDS)
        chunks.append(
            (
                doc_idx + num_docs,
                features,
                freqs,
                label_model.posterior(_vote_matrix(labellers, profile)),
            )
        )
        num_docs += len(texts)
    rows, features, freqs, targets = map(np.concatenate, zip(*chunks))

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            logistic(
                np.bincount(rows, weights[features] * freqs, num_docs) + weights[-1]
            )
            - targets
        ) / num_docs
        return np.append(
            np.bincount(features, errors[rows] * freqs, _FEATURES)
            + _L2_PENALTY * weights[:-1],
            errors.sum(),
        )

    return minimise_adam(gradient, np.zeros(_FEATURES + 1), steps=80, rate=1.0)


def _score(weights: np.ndarray, texts: Texts) -> pa.Array:
    profile = TextProfile(texts)
    weight_sums = np.bincount(
        profile.owners,
        sum(weights[features] for features in _hash_features(profile)),
        len(texts),
    )
    word_counts = profile.words.counts
    return pa.array(
        logistic(weight_sums / (word_counts + _PADDING_WORDS) + weights[-1])
        * (word_counts > 0)
    )
