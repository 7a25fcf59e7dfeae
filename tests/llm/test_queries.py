"""Test the queries with production settings on the sample tables, against brute-force results or held-out labels."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from scoreloom.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose
from tests.rows import index_by_key, collect_rows


@pytest.fixture(scope="module")
def folder(data):
    """Return the sample data directory, preferring the one with extra nulls and duplicates if it exists."""
    return data / "odd" if (data / "odd").exists() else data / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(folder) -> list[dict]:
    return pq.read_table(folder / "labels.parquet").to_pylist()


@pytest.fixture
def by_document(spark, folder, texts):
    def run_query(query) -> dict[int, dict]:
        rows = index_by_key(collect_rows(query(spark, str(folder))), "doc_id")
        assert rows.keys() == texts.keys()
        return rows

    return run_query


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_language_model_scores(by_document, texts):
    rows = by_document(queries.language_model_scores)
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    for doc_id, expected in zip(
        texts, brute_force.unigram_scores(train_texts, list(texts.values()))
    ):
        metrics = [
            rows[doc_id][name]
            for name in ("n_tokens", "n_known", "train_tokens", "base_score")
        ]
        assert metrics == pytest.approx(expected)
    held_out_scores = [row["bits_per_byte"] for row in rows.values() if row["held_out"]]
    assert (
        len(held_out_scores) == len(texts) - len(train_texts)
        and np.median(held_out_scores) < 2.4
    )


def test_simhash_groups(by_document, texts):
    rows = by_document(queries.simhash_groups)
    fingerprints = {doc_id: int(row["fingerprint"], 16) for doc_id, row in rows.items()}
    assert fingerprints == {
        doc_id: brute_force.simhash(text) for doc_id, text in texts.items()
    }
    assert {
        doc_id: row["component_id"] for doc_id, row in rows.items()
    } == brute_force.components(fingerprints, 4)


def test_sentence_span_dedup(by_document, texts):
    rows = by_document(queries.sentence_span_dedup)
    seen = set()
    for doc_id, text in sorted(texts.items()):
        assert len(rows[doc_id]["text"].encode() if text else b"") + rows[doc_id][
            "n_removed"
        ] == len(text.encode())
        assert not (
            text in seen and len(text.split()) >= 40 and rows[doc_id]["text"].strip()
        )
        seen.add(text)
    assert np.mean([row["n_spans"] == 0 for row in rows.values()]) > 0.75


def test_quality_scores(by_document, labels):
    rows = by_document(queries.quality_scores)
    is_correct = [
        rows[row["doc_id"]]["keep"] == row["quality"]
        for row in labels
        if row["quality"] is not None
    ]
    assert np.mean(is_correct) > 0.95


def test_source_mix(by_document, texts):
    rows = by_document(queries.source_mix)
    sizes = Counter()
    sampled_words = Counter()
    for doc_id, row in rows.items():
        sizes[row["source"]] += len(brute_force.words(texts[doc_id]))
        sampled_words[row["source"]] += row["taken"]
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            [5, 2, 1] * len(sizes),
        )
    )
    assert sampled_words == pytest.approx(
        brute_force.mix_targets(sizes, weights, 1.5, 2), abs=0.5
    )


def test_toxicity_scores(by_document, labels):
    rows = by_document(queries.toxicity_scores)
    confusion_matrix = Counter(
        (row["toxic"], rows[row["doc_id"]]["predicted"])
        for row in labels
        if rows[row["doc_id"]]["held_out"]
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
    )


def test_suffix_array_dedup(spark, data):
    texts = index_by_key(
        pq.read_table(data / "sf0.001" / "documents.parquet").to_pylist(),
        "doc_id",
        "text",
    )
    rows = index_by_key(
        collect_rows(queries.suffix_array_dedup(spark, str(data / "sf0.001"))), "doc_id"
    )
    expected_spans = brute_force.repeated_bytes(
        [text.encode() for text in texts.values()], 400
    )
    for (doc_id, text), spans in zip(texts.items(), expected_spans):
        expected_metrics = [
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
        ]
        assert [
            rows[doc_id][name] for name in ("n_bytes", "n_removed", "n_spans")
        ] == expected_metrics
        assert (rows[doc_id]["kept_sha256"] == sha256(text)) == (not spans)


def test_suffix_array_dedup_returns_remaining_text(spark, tmp_path):
    # Synthetic texts. "é" and "è" share their first UTF-8 byte, so the removed span ends mid-character.
    rng = random.Random(1)
    passage = "".join(rng.choices("abcd ", k=400))
    clean_text = generate_prose(rng)
    texts = [
        f"One:{passage}.",
        f"Two;{passage}!",
        f"{passage}é",
        f"{passage}è",
        f"({passage[:399]})",
        clean_text,
        "",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = queries.suffix_array_dedup(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    rows = collect_rows(result_df.orderBy("doc_id"))
    assert [row["text"] for row in rows] == [
        "One:.",
        "Two;!",
        "\ufffd",
        "\ufffd",
        texts[4],
        clean_text,
        "",
        "",
    ]
    assert [row["n_removed"] for row in rows] == [400, 400, 401, 401, 0, 0, 0, 0]
    assert rows[2]["kept_sha256"] == hashlib.sha256("é".encode()[1:]).hexdigest()


def test_nearest_neighbours(spark, data):
    table = pq.read_table(data / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    cosines = vectors[ids % 50 == 0] @ vectors.T / np.linalg.norm(vectors, axis=1)
    exact_pairs = {
        (query_id, ids[i])
        for query_id, scores in zip(ids[ids % 50 == 0], cosines)
        for i in np.argsort(-scores)[1:6]
    }
    results = index_by_key(
        collect_rows(queries.nearest_neighbours(spark, str(data / "sf0.1"))),
        ("query_id", "vec_id"),
    )
    assert len(results) == len(exact_pairs) and len(
        exact_pairs & results.keys()
    ) >= 0.9 * len(exact_pairs)


def test_bpe_round_trip(by_document, texts):
    rows = by_document(queries.bpe_round_trip)
    tokenizer = Tokenizer.from_file(queries.vocabulary_file())
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = [
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        ]
        assert list(rows[doc_id].values()) == [doc_id, len(ids), *digests]
