"""Tests comparing column functions with plain Python on edge cases and random text."""

import itertools
import random
import re
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from scoreloom.functions import (
    dates,
    months,
    numbers,
    redaction,
    retries,
    text,
    verdicts,
)

# Fake values that only match the format of real secrets.
FAKE_SECRETS = [
    "DAPI" + "0a" * 16,
    "AKIA" + "Q7" * 8,
    "sk-" + "ab1" * 8,
    "ghp_" + "aB3" * 12,
    "bearer " + "x9." * 8,
    "Api-Key = '" + "z8" * 6 + "'",
    "SECRET:" + "k" * 8,
    "paſſword=" + "k" * 8,
    "token: sk-" + "ab1" * 8,
]


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"index int, value {data_type}")
    return [
        row[0]
        for row in df.orderBy("index").select(column_fn(F.col("value"))).collect()
    ]


def assert_expected_outputs(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def random_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(7)
    separators = ["", "", " ", "\n", "é", "_", "-", "7", "東", "🌤️", " ", '"', "word "]
    return [
        "".join(rng.choices(fragments + separators, k=rng.randint(0, 9)))
        for _ in range(count)
    ]


def test_every_month_pair_expands_to_inclusive_range(spark):
    def expand_range(first, last):
        months_from_first = itertools.dropwhile(
            first.__ne__, itertools.cycle(months.MONTHS)
        )
        return [*itertools.takewhile(last.__ne__, months_from_first), last]

    pairs = itertools.product(months.MONTHS, repeat=2)
    assert_expected_outputs(
        spark,
        months.month_ranges,
        {f"go {a} to {b}.": [expand_range(a, b)] for a, b in pairs},
    )


def test_month_ranges_require_word_boundaries_and_do_not_overlap(spark):
    cases = {
        "may-june-july": [["may", "june"]],
        "may –\njune, december—january": [["may", "june"], ["december", "january"]],
        "maythrujune": [["may", "june"]],
        "dismay to june": [],
        "émay to june": [],
        "may to juneau": [],
        "may to june2": [],
        "may and june": [],
        None: None,
    }
    assert_expected_outputs(spark, months.month_ranges, cases)


def test_mask_secrets_matches_python_regex(spark):
    texts = random_texts(FAKE_SECRETS + ["sk-short", "tokens", "key"], 3000)
    expected = texts
    for pattern in redaction.SECRET_PATTERNS:
        expected = [re.sub(pattern, "[REDACTED]", value) for value in expected]
    assert apply(spark, redaction.mask_secrets, texts) == expected
    assert sum(original != masked for original, masked in zip(texts, expected)) > 1000


def test_count_secrets_applies_each_pattern_to_original_text(spark):
    texts = random_texts(FAKE_SECRETS, 500)
    secret_counts = [
        counts or [0] * 6 for counts in apply(spark, redaction.count_secrets, texts)
    ]
    assert secret_counts == [
        [len(re.findall(pattern, value)) for pattern in redaction.SECRET_PATTERNS]
        for value in texts
    ]


def test_truncation_counts_code_points(spark):
    max_length_text = "🧭" * 4000
    assert_expected_outputs(
        spark,
        redaction.shorten,
        {
            max_length_text: max_length_text,
            max_length_text + "x": max_length_text + "... [truncated]",
            "": "",
            None: None,
        },
    )


def test_strip_matches_python_strip(spark):
    texts = random_texts(["\t", " ", "　", "\x1c", "\x85", "​", "a b"], 500)
    assert apply(spark, text.strip, texts) == [value.strip() for value in texts]


def test_title_case_capitalizes_after_every_non_letter(spark):
    cases = {
        " öST-vik\n": " Öst-Vik\n",
        "o'mara 2nd": "O'Mara 2Nd",
        "🧭x": "🧭X",
        "": "",
        None: None,
    }
    assert_expected_outputs(spark, text.title_case, cases)


def test_estimates_tokens_from_character_count(spark):
    assert_expected_outputs(
        spark, text.estimated_tokens, {None: 0, 0: 0, 1: 1, 7: 1, 8: 2}, "int"
    )


def test_decimal_number_parses_only_finite_decimal_notation(spark):
    valid_cases = {"1": 1.0, " -.25\n": -0.25, "+4e-1": 0.4, "5.": 5.0, " 7": 7.0}
    invalid_cases = dict.fromkeys(
        ["1d", "2f", "1,5", "NaN", "Infinity", "1e999", "0x10", ".", "", "1 2", None]
    )
    assert_expected_outputs(spark, numbers.decimal_number, valid_cases | invalid_cases)


def test_whole_number_rounds_half_to_even(spark):
    assert_expected_outputs(
        spark,
        numbers.whole_number,
        {"0.5": 0, "1.5": 2, "2.5": 2, "n/a": None, "NaN": None, "1e30": None},
    )


def test_verdict_parsing_is_case_insensitive_and_does_not_trim_whitespace(spark):
    cases = {
        "TRUE": "pass",
        "1": "pass",
        "Incorrect": "fail",
        "0": "fail",
        " yes": None,
        "1.0": None,
        None: None,
    }
    assert_expected_outputs(spark, verdicts.pass_fail, cases)


def test_utc_date_at_day_boundaries(spark):
    cases = {
        datetime(2026, 1, 31, 23, 59, 59, 999_999, UTC): date(2026, 1, 31),
        datetime(2026, 2, 1, tzinfo=UTC): date(2026, 2, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC): date(1969, 12, 31),
    }
    assert_expected_outputs(spark, dates.utc_date, cases, "timestamp")


def test_python_and_spark_retry_predicates_agree(spark):
    bodies = [
        None,
        "",
        "REQUEST_LIMIT_EXCEEDED",
        "request_limit_exceeded",
        "upstream: Error code: 429",
    ]
    responses = list(
        itertools.product([None, 200, 400, 401, 429, 500, 502, 503, 504], bodies)
    )
    rows = (
        spark.createDataFrame(responses, "status int, body string")
        .select("*", retries.is_retryable())
        .collect()
    )
    assert all(
        retryable == retries.should_retry(status, body)
        for status, body, retryable in rows
    )
    assert sum(retryable for _, _, retryable in rows) == 4 * len(bodies) + 2
