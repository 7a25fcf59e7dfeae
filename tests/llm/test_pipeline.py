"""Test the five pipeline stages on a synthetic corpus containing junk, duplicates and a shared passage."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scoreloom.llm.queries import vocabulary_file
from scoreloom.session import stored
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_prose, sentence
from tests.rows import collect_rows

PASSAGE = sentence(random.Random(0), 60)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    clean_texts = [
        generate_prose(rng, 2000 if n == 9 else 20) + f"\n{PASSAGE}" * (n in (4, 5, 6))
        for n in range(60)
    ]
    junk_texts = [
        " ".join(f"{word}###" for word in generate_prose(rng).split())
        for _ in range(12)
    ]
    rows = [
        *enumerate(clean_texts),
        *enumerate([*junk_texts, None, ""], 100),
        (200, clean_texts[0]),
        (201, clean_texts[9] + " Edited."),
    ]
    rows += [(1, clean_texts[1]), (202, PASSAGE), (None, generate_prose(rng))]
    path = tmp_path_factory.mktemp("corpus")
    sources = [("a", "b", "c", None)[n % 4] for n in range(len(rows))]
    documents(spark, rows, sources, clashing=True).write.parquet(
        str(path / "documents.parquet")
    )
    return str(path)


@pytest.fixture(scope="module")
def outputs(spark, folder) -> list[list[dict]]:
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(
            stage(spark, docs_df.selectExpr("*", "1 AS removed", "2 AS ids"), folder),
            name,
        )
        results.append(collect_rows(docs_df))
    return results


def test_each_stage_removes_only_expected_content(outputs):
    filtered_ids, deduplicated_ids, cleaned_ids = (
        Counter(row["doc_id"] for row in rows) for rows in outputs[:3]
    )
    assert filtered_ids == Counter([*range(60), 1, 200, 201, 202, None])
    assert deduplicated_ids == Counter([*range(60), 202, None])
    assert cleaned_ids == Counter([*range(60), None])
    assert [row["doc_id"] for row in outputs[2] if PASSAGE in row["text"]] == [4]
    assert all(
        tuple(row) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in outputs[:4]
        for row in rows
    )
    assert all(
        row["n_chars"] == len(row["text"]) for rows in outputs[:4] for row in rows
    )


def test_mix_meets_target_volume_and_is_fully_tokenized(outputs):
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in outputs[2:4]
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    tokenizer = Tokenizer.from_file(vocabulary_file())
    expected = [
        (row["doc_id"], *tokenizer.encode(row["text"], add_special_tokens=False).ids)
        for row in outputs[3]
    ]
    assert Counter((row["doc_id"], *row["ids"]) for row in outputs[4]) == Counter(
        expected
    )


def test_pipeline_is_deterministic(spark, folder, outputs):
    assert_same_rows(collect_rows(corpus_pipeline.run(spark, folder)), outputs[-1])


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
