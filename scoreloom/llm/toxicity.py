"""Sentence-level toxicity detection, trained on document-level labels with multiple-instance learning.

A sentence's probability is a logistic function of its *cues*: hashed word and word-prefix features. A document is
toxic if any of its sentences is (noisy-OR), so one clear insult flags even a long text. Spark first selects the
features associated with toxic documents, which reduces each training document to the few sentences containing them.
Maximising the noisy-OR likelihood then separates the predictive cues from those that only co-occur with them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.batches import (
    to_list_array,
    map_texts,
    iter_text_slices,
    append_columns,
)
from scoreloom.llm.cuts import text_bytes
from scoreloom.llm.descent import minimise_adam, logistic
from scoreloom.llm.frames import let, sample_by_hash
from scoreloom.llm.texts import Spans, Texts, byte_lookup_table, run_starts, splitmix64
from scoreloom.session import stored

_IN_TERM = byte_lookup_table([*(ascii_letters + digits).encode(), *range(0x80, 0x100)])
_PREFIX_BYTES = (4, 5, 6, 7)
# Log-odds of a sentence with no cues: it takes about a million such sentences to give a text a borderline score.
_BLANK_LOGIT = -15.0
# Noisy-OR leak: the probability that a document is labelled toxic without any toxic sentence.
_LEAK = 0.01
_MIN_EVIDENCE = 6.0
_TYPICAL_SENTENCE_COUNT = 32
_SENTENCE_SCORES_SCHEMA = "array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes and the contribution of each cue to a sentence's log-odds.

    A cue that also occurs by chance is weaker evidence in a long text than in a short one, so its weight decays by
    `fading` times the log of the text's relative length. Cues absent from all non-toxic examples do not decay.
    """

    cues: pd.Index
    weights: np.ndarray
    fading: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_train_docs: int = 30_000
) -> ToxicityModel:
    """Train on a hash-based sample of about `max_train_docs` rows of `labels` (`doc_id`, and `toxic` as 0 or 1).

    Null labels and ids are dropped. Duplicate ids are merged into one example that takes the maximum text and is toxic
    if any of its labels is. The model detects nothing unless there are both toxic and non-toxic examples.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sampled_labels = sample_by_hash(
        valid_labels, F.col("doc_id"), valid_labels.count(), max_train_docs
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = stored(
        labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
        "toxicity-examples",
    )

    candidates = (
        _select_toxic_features(examples.select("toxic", "text"))
        .toArrow()
        .sort_by("feature")
    )
    cues = pd.Index(candidates["feature"].to_numpy())
    bags = examples.select(
        F.xxhash64("doc_id", "text").alias("turn"), "toxic", "text"
    ).mapInArrow(
        partial(_build_cue_bags, cues),
        "turn long, toxic boolean, log_size double, sentences array<array<long>>",
    )
    weights, decay = _fit_noisy_or(bags.toArrow().sort_by("turn"), candidates)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], decay[weights > 0])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and an array of `offending` sentences to each row of `docs`.

    `offending` holds the byte ranges and scores of sentences at or above `sentence_threshold`, in text order. Scores
    depend only on the full text: null and empty texts score 0, and duplicates score the same regardless of id. Existing
    `score` and `offending` columns are overwritten and all others pass through. Empty input gives empty output.
    """
    prediction = map_texts(
        partial(_score, model, sentence_threshold),
        f"score double, offending {_SENTENCE_SCORES_SCHEMA}",
    )
    fields = {name: F.col("score")[name] for name in ("score", "offending")}
    return docs.withColumn("score", prediction).withColumns(fields)


def offending_sentences(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return one row per offending sentence, with `doc_id`, `start`, `end`, `score` and the `sentence` text."""

    def add_sentence_text(data: Column, span: Column) -> Column:
        return span.withField(
            "sentence",
            F.substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
                "string"
            ),
        )

    sentences = let(
        text_bytes(),
        lambda data: F.transform(
            "offending", lambda span: add_sentence_text(data, span)
        ),
    )
    return score_toxicity(
        docs.select("doc_id", "text"), model, sentence_threshold
    ).select("doc_id", F.inline(sentences))


def _extract_features(texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return term spans, feature hashes (lowercased terms, then their prefixes) and the term index of each hash."""
    lowercased = texts.lower()
    terms = texts.words(_IN_TERM)
    prefixes = lowercased.packed(terms.starts, 8)
    lengths = terms.lengths
    hashes = [lowercased.feature_hashes(terms)]
    term_idx = [np.arange(len(lengths))]
    for prefix_length in _PREFIX_BYTES:
        term_idx.append(np.flatnonzero(lengths >= prefix_length))
        hashes.append(splitmix64(prefixes[term_idx[-1]] << 64 - 8 * prefix_length))
    return terms, np.concatenate(hashes).view(np.int64), np.concatenate(term_idx)


def _select_toxic_features(examples: DataFrame) -> DataFrame:
    """Select features with a significantly high `share` of toxic occurrences, by log-likelihood ratio (`evidence`).

    Terms are deduplicated per document, so repeating a term adds no evidence, while different forms of one stem do.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches, 2 << 20):
            terms, hashes, term_idx = _extract_features(texts)
            doc_idx = terms.owners
            is_first = ~pd.Index(hashes[: len(doc_idx)] ^ doc_idx).duplicated()[
                term_idx
            ]
            codes, features = pd.factorize(hashes[is_first])
            is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)[
                doc_idx[term_idx[is_first]]
            ]
            toxic, harmless = (
                np.bincount(codes[mask], minlength=len(features))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"feature": features, "toxic": toxic, "harmless": harmless}
            )

    sums = [F.sum(name).alias(name) for name in ("toxic", "harmless")]
    partial_counts = examples.mapInArrow(
        count_features, "feature long, toxic long, harmless long"
    )
    counts = stored(partial_counts.groupBy("feature").agg(*sums), "toxicity-features")
    total_toxic, total_harmless = (total or 0 for total in counts.agg(*sums).first())
    base_rate = (total_toxic + 1) / (total_toxic + total_harmless + 2)
    toxic = F.col("toxic")
    harmless = F.col("harmless")
    share = F.col("share")
    evidence = toxic * F.log(share / base_rate) + F.coalesce(
        harmless * F.log((1 - share) / (1 - base_rate)), F.lit(0)
    )
    double_odds_threshold = 2 * base_rate / (1 + base_rate)
    return (
        counts.withColumn("share", toxic / (toxic + harmless))
        .select("feature", "share", evidence.alias("evidence"))
        .where((share > double_odds_threshold) & (F.col("evidence") >= _MIN_EVIDENCE))
    )


def _match_sentence_cues(
    cues: pd.Index, texts: Texts
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the byte ranges of all sentences and the distinct (sentence, cue) index pairs, in sentence order."""
    words = texts.words()
    word_ranges = texts.sentences(words)
    sentences = Spans(
        words.starts[word_ranges.starts],
        words.ends[word_ranges.ends - 1],
        word_ranges.bounds,
    )
    terms, hashes, term_idx = _extract_features(texts)
    cue_idx = cues.get_indexer(hashes)
    sentence_idx = (
        np.searchsorted(sentences.starts, terms.starts[term_idx[cue_idx >= 0]], "right")
        - 1
    )
    return sentences, *np.divmod(
        np.unique(sentence_idx << 32 | cue_idx[cue_idx >= 0]), 1 << 32
    )


def _log_length_ratios(sentences: Spans) -> np.ndarray:
    return np.log((1 + sentences.counts) / _TYPICAL_SENTENCE_COUNT)


def _build_cue_bags(
    cues: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        sentences, sentence_idx, cue_idx = _match_sentence_cues(cues, texts)
        group_starts = np.flatnonzero(run_starts(sentence_idx))
        cues_by_sentence = to_list_array(cue_idx, np.append(group_starts, len(cue_idx)))
        sentences_by_doc = to_list_array(
            cues_by_sentence,
            np.searchsorted(sentence_idx[group_starts], sentences.bounds),
        )
        yield append_columns(
            rows, log_size=_log_length_ratios(sentences), sentences=sentences_by_doc
        )


def _fit_noisy_or(bags: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Fit non-negative cue weights and length decay, with an L1 penalty that is weaker for cues with more evidence."""
    sentences_by_doc = bags["sentences"].combine_chunks()
    sentences = sentences_by_doc.flatten()
    is_toxic = bags["toxic"].to_numpy()
    doc_idx = sentences_by_doc.value_parent_indices().to_numpy()
    sentence_idx = sentences.value_parent_indices().to_numpy()
    cue_idx = sentences.flatten().to_numpy()
    share = candidates["share"].to_numpy()
    n_cues = len(candidates)
    log_size = bags["log_size"].to_numpy()[doc_idx[sentence_idx]] * (share[cue_idx] < 1)
    penalty = np.tile((_MIN_EVIDENCE / candidates["evidence"].to_numpy()) ** 2, 2)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, decay = parameters.reshape(2, n_cues)
        logits = (
            np.bincount(
                sentence_idx,
                weights[cue_idx] - decay[cue_idx] * log_size,
                len(sentences),
            )
            + _BLANK_LOGIT
        )
        hazard = np.bincount(doc_idx, np.logaddexp(0, logits), len(is_toxic)) + _LEAK
        logit_grad = (
            np.where(is_toxic, -1 / np.expm1(np.minimum(hazard, 50)), 1)[doc_idx]
            * logistic(logits)
        )[sentence_idx]
        return (
            np.append(
                np.bincount(cue_idx, logit_grad, n_cues),
                np.bincount(cue_idx, -logit_grad * log_size, n_cues),
            )
            + penalty
        )

    initial_parameters = np.append(-_BLANK_LOGIT * share**2, 0.5 * (share < 1))
    return minimise_adam(
        compute_gradient, initial_parameters, steps=400, rate=0.3, floor=0
    ).reshape(2, n_cues)


def _score(model: ToxicityModel, threshold: float, texts: Texts) -> pa.Array:
    sentences, sentence_idx, cue_idx = _match_sentence_cues(model.cues, texts)
    doc_idx = sentences.owners
    cue_weights = (
        model.weights[cue_idx]
        - model.fading[cue_idx] * _log_length_ratios(sentences)[doc_idx[sentence_idx]]
    )
    logits = np.bincount(sentence_idx, cue_weights, len(doc_idx)) + _BLANK_LOGIT
    scores = -np.expm1(-np.bincount(doc_idx, np.logaddexp(0, logits), len(texts))) + 0.0
    offending_idx = np.flatnonzero(logistic(logits) >= threshold)
    doc_offsets = texts.offsets[doc_idx[offending_idx]]
    span_fields = {
        "start": (sentences.starts[offending_idx] - doc_offsets).astype(np.int32),
        "end": (sentences.ends[offending_idx] - doc_offsets).astype(np.int32),
        "score": logistic(logits[offending_idx]),
    }
    offending = to_list_array(
        pa.record_batch(span_fields).to_struct_array(),
        np.searchsorted(offending_idx, sentences.bounds),
    )
    return pa.record_batch({"score": scores, "offending": offending}).to_struct_array()
