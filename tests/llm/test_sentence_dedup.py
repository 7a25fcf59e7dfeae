"""Test sliding-window sentence deduplication against a brute-force search of all sentence spans."""

import random
from dataclasses import astuple

import pytest

from scoreloom.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    find_repeated_spans,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sentence,
)
from tests.rows import index_by_key, collect_rows


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(2, 6, 12), SpanRule(run_on_words=12)]
)
def test_sentence_dedup_matches_brute_force(spark, rule):
    rng = random.Random(1)
    sentence_pool = [sentence(rng, word_count) for word_count in (1, 2, 5, 9, 14, 42)]
    sentence_pool += ['He said "no."', "no full stop", "**Bold?**", "?"]
    texts = [
        " " * (n % 2)
        + "".join(
            rng.choice(sentence_pool) + rng.choice([" ", "  ", "\n"])
            for _ in range(n % 13)
        )
        for n in range(90)
    ]
    texts = dict(enumerate([*texts, *filter(None, EDGE_CASE_TEXTS)], start=-5))

    cleaned = index_by_key(
        collect_rows(
            remove_repeated_sentences(documents(spark, reversed(texts.items())), rule)
        ),
        "doc_id",
        "text",
    )
    assert cleaned == brute_force.without_repeated_sentences(texts, *astuple(rule))
    assert 10 < sum(cleaned[doc_id] != text for doc_id, text in texts.items()) < 85


def test_keeps_first_occurrence_of_passage_and_all_short_lines(spark):
    rng = random.Random(2)
    passage = sentence(rng, 55)
    menu = "Home. About. Contact."
    unique_texts = [
        generate_prose(rng, 4000 if doc_id == 3 else 5) for doc_id in range(30)
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, f"{menu}\n{text}\n{passage}")
            for doc_id, text in enumerate(unique_texts)
        ],
    )

    cleaned = index_by_key(collect_rows(remove_repeated_sentences(docs_df)), "doc_id")
    assert cleaned.pop(0)["removed"] == []
    for doc_id, row in cleaned.items():
        start = len(menu) + len(unique_texts[doc_id].encode()) + 2
        assert row["text"] == f"{menu}\n{unique_texts[doc_id]}\n"
        assert row["removed"] == [
            {"start": start, "end": start + len(passage.encode())}
        ]


def test_detects_fifty_word_duplicates_at_any_offset_in_unpunctuated_text(spark):
    rng = random.Random(5)
    passages = [sentence(rng, 50)[:-1] for _ in range(40)]
    contexts = [
        (sentence(rng, 1 + n % 30)[:-1], sentence(rng, 1 + n % 70)[:-1])
        for n in range(80)
    ]
    texts = {
        n: f"{prefix} {passages[n % 40]} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    }

    cleaned = index_by_key(
        collect_rows(remove_repeated_sentences(documents(spark, texts.items()))),
        "doc_id",
        "text",
    )
    assert cleaned == brute_force.without_repeated_sentences(
        texts, *astuple(SpanRule())
    )
    for n, (prefix, _) in enumerate(contexts):
        removed_words = len(texts[n].split()) - len(cleaned[n].split())
        assert removed_words == 0 if n < 40 else 20 <= removed_words <= 52
        assert cleaned[n].split()[: len(prefix.split()) - 1] == prefix.split()[:-1]


def test_fully_removes_mid_sentence_passages_and_preserves_clean_documents(spark):
    rng, texts, expected = random.Random(6), {}, {}
    for n, sizes in enumerate(
        [(25, 25), (38, 38), (24, 34, 24), (20, 4, 5, 6, 20), (9, 30, 30, 9), (25, 24)]
        * 4
    ):
        passage = " ".join(sentence(rng, size) for size in sizes)[:-1]
        for doc_id in (n, 100 + n, 200 + n):
            prefix = f"{generate_prose(rng, 3)} Before{doc_id} "
            suffix = f"after{doc_id}. {generate_prose(rng, 3)}"
            texts[doc_id] = f"{prefix}{passage} {suffix}"
            expected[doc_id] = (
                prefix + suffix if doc_id > n and sum(sizes) >= 50 else texts[doc_id]
            )
        texts[300 + n] = expected[300 + n] = generate_prose(rng, 30)

    assert (
        index_by_key(
            collect_rows(remove_repeated_sentences(documents(spark, texts.items()))),
            "doc_id",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(passage_words=8)])
def test_dedup_of_overlapping_excerpts_matches_brute_force(spark, rule):
    rng = random.Random(7)
    source_words = " ".join(
        sentence(rng, rng.randint(1, 45)) for _ in range(80)
    ).split()
    starts_by_doc = [rng.choices(range(len(source_words)), k=3) for _ in range(30)]
    texts = {
        n: " ".join(
            word
            for start in [*starts, starts[0] + 5]
            for word in source_words[start : start + rng.randint(30, 90)]
        )
        for n, starts in enumerate(starts_by_doc)
    }
    texts |= {
        100
        + n: " ".join(f"the-same-{n}-{position:02}-the-same" for position in range(60))
        for n in range(2)
    }

    cleaned = index_by_key(
        collect_rows(remove_repeated_sentences(documents(spark, texts.items()), rule)),
        "doc_id",
        "text",
    )
    assert cleaned == brute_force.without_repeated_sentences(texts, *astuple(rule))


def test_consecutive_repeats_are_removed_as_single_span(spark):
    docs_df = documents(spark, [(1, "so on and on " * 50_000)])
    assert find_repeated_spans(docs_df).count() == 1
    assert len(remove_repeated_sentences(docs_df).first().text.split()) < 30


def test_handles_nulls_duplicate_ids_and_colliding_columns(spark):
    text = generate_prose(random.Random(3))
    other_text = generate_prose(random.Random(4))
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows, clashing=True).selectExpr(
        "*", "1 AS removed", "2 AS kept"
    )

    cleaned = collect_rows(remove_repeated_sentences(docs_df))
    expected = [
        (None, text),
        (1, text),
        (1, text),
        (2, ""),
        (2, other_text),
        (3, None),
        (4, ""),
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in cleaned), key=str) == sorted(
        expected, key=str
    )
    assert all(row[name] == "extra" for row in cleaned for name in COLLIDING_COLUMNS)


def test_empty_input_returns_no_rows_and_invalid_rules_raise(spark):
    assert remove_repeated_sentences(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SpanRule(sentences=0)
    with pytest.raises(ValueError):
        SpanRule(run_on_words=3)
    with pytest.raises(ValueError):
        SpanRule(passage_words=3)
