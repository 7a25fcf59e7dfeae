"""Test sparse suffix array deduplication against brute-force window counts, and suffix sorting against `sorted`."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm.deep_shallow import sort_suffixes
from scoreloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)
from tests.rows import index_by_key, collect_rows

BLOCKS = st.sampled_from(
    [b"", b"\0", b"a", b"\xff", b"ab" * 8, b"\0" * 31, b"long common prefix " * 3]
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(BLOCKS, max_size=5).map(b"".join), max_size=40))
def test_deep_shallow_sort_returns_suffix_and_lcp_arrays(suffixes):
    order, lcp = sort_suffixes(suffixes)
    expected = sorted(suffixes)
    assert [suffixes[i] for i in order] == expected
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def assert_equals_brute_force(spark, texts, length, **options):
    result = index_by_key(
        collect_rows(
            remove_repeated_bytes(documents(spark, enumerate(texts)), length, **options)
        ),
        "doc_id",
    )
    encoded = [(text or "").encode() for text in texts]
    for doc_id, (text, spans) in enumerate(
        zip(encoded, brute_force.repeated_bytes(encoded, length))
    ):
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        assert [
            (span["start"], span["end"]) for span in result[doc_id]["removed"]
        ] == spans
        assert result[doc_id]["kept"] == b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return result


@pytest.mark.parametrize(
    ("length", "max_bucket"), [(1, 1000), (13, 1000), (13, 30), (26, 2)]
)
def test_random_repeats_in_small_alphabet_match_brute_force(spark, length, max_bucket):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randrange(120))) for _ in range(60)]
    assert_equals_brute_force(
        spark,
        [*texts, *EDGE_CASE_TEXTS, "z" * length, "y" * (length + 1)],
        length,
        max_bucket=max_bucket,
    )


def test_removes_shared_passages_duplicates_and_periodic_text_at_production_length(
    spark,
):
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdefgh ", k=900))
    long_text = generate_prose(rng, 12_000)
    texts = [f"{n}{passage[:size]}{n}" for n, size in enumerate((399, 400, 401))]
    texts += [
        generate_prose(rng)
        + passage[rng.randrange(300) : rng.randrange(500, 900)]
        + generate_prose(rng)
        for _ in range(20)
    ]
    texts += [
        long_text,
        long_text[:2000] + "#" + long_text[2001:5000],
        "Intro. " + "again " * 500 + "End.",
        *[generate_prose(rng)] * 3,
        generate_prose(rng),
    ]

    result = assert_equals_brute_force(spark, texts, 400)
    assert [len(result[doc_id]["kept"]) for doc_id in range(3)] == [401, 2, 3]
    assert result[len(texts) - 1]["removed"] == []


def test_handles_nulls_duplicate_ids_and_colliding_columns(spark):
    rows = [
        (None, "only once"),
        (1, "only once"),
        (2, "given twice"),
        (2, "given twice"),
        (2, "another text"),
    ]
    docs_df = documents(spark, rows, clashing=True).selectExpr(
        "*", "1 AS removed", "2 AS kept"
    )

    result = collect_rows(remove_repeated_bytes(docs_df, 8))
    assert sorted(row["kept"] for row in result) == [
        b"",
        b"",
        b"another text",
        b"only once",
        b"only once",
    ]
    assert all(row[name] == "extra" for row in result for name in COLLIDING_COLUMNS)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()
