"""Exact tokenizer-based counts and calibrated estimates that improve on the default token count heuristic."""

from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import messages
from scoreloom.functions.text import estimated_tokens
from scoreloom.operators import calls
from scoreloom.operators.payloads import deduplicate_traces
from scoreloom.operators.skew import lookup

# Takes texts; returns the number of tokens in each.
TokenCounter = Callable[[list[str]], list[int]]


def vocabulary_counter(tokenizer_json: str) -> Callable[[], TokenCounter]:
    """Return a token counter loader for the contents of a model's `tokenizer.json`. Requires `tokenizers`."""

    def load() -> TokenCounter:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]

    return load


def encoding_counter(encoding_name: str) -> Callable[[], TokenCounter]:
    """Return a token counter loader for a BPE encoding. Requires `tiktoken` and a cached or downloadable encoding."""

    def load() -> TokenCounter:
        import tiktoken

        encoding = tiktoken.get_encoding(encoding_name)
        return lambda texts: [len(encoding.encode_ordinary(text)) for text in texts]

    return load


def count_unreported_tokens(
    logged_calls: DataFrame, load_counter: Callable[[], TokenCounter]
) -> DataFrame:
    """Count tokens for successful calls whose endpoint reported no usage. Each task loads the tokenizer once."""

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter()
        for texts in batches:
            yield pa.array(counter(texts.fill_null("").to_pylist()), pa.int64())

    successful_calls = calls.with_usage(
        calls.with_answer(logged_calls.filter("status < 400"))
    )
    texts = F.when(
        F.expr(f"shape != 'invalid' AND usage_source = '{calls.ESTIMATED}'"),
        F.array(
            F.struct(messages.full_text(F.col("messages")).alias("request"), "answer")
        ),
    )
    return (
        successful_calls.select("call_id", F.inline(texts))
        .distinct()
        .select(
            "call_id",
            count_tokens("request").alias("input_tokens"),
            count_tokens("answer").alias("output_tokens"),
        )
        .selectExpr(
            "*",
            "input_tokens + output_tokens AS total_tokens",
            "'estimated_bpe' AS usage_source",
        )
    )


def calibrate_estimates(decoded: DataFrame, test_start: datetime) -> DataFrame:
    """Fit output tokens per character for each agent, training on usage reported before `test_start`.

    The remaining traces are used to measure the mean absolute error of the fitted slope and the default heuristic.
    """
    is_valid_sample = f"usage_source = '{calls.REPORTED}' AND answer != '' AND output_tokens IS NOT NULL"
    samples = deduplicate_traces(
        decoded.select(
            "trace_id",
            "agent_name",
            (F.col("request_time") < F.lit(test_start)).alias("trains"),
            F.expr(
                f"IF({is_valid_sample}, CAST(length(answer) AS double), NULL) AS chars"
            ),
            F.expr("CAST(output_tokens AS double) AS tokens"),
        )
    ).filter("chars IS NOT NULL")
    slopes = (
        samples.filter("trains")
        .groupBy("agent_name")
        .agg(
            F.expr("count(*) AS n_train"),
            F.expr("sum(chars * tokens) / sum(chars * chars) AS tokens_per_char"),
            F.expr("min(chars) < max(chars) AS varies"),
        )
        .filter("varies")
    )
    test_errors = (
        lookup(samples.filter("NOT trains"), slopes, ["agent_name"], "inner")
        .groupBy("agent_name")
        .agg(
            F.expr("count(*) AS n_test"),
            F.expr("avg(abs(tokens - tokens_per_char * chars)) AS fitted_mae"),
            F.avg(F.abs(F.col("tokens") - estimated_tokens(F.col("chars")))).alias(
                "rule_mae"
            ),
        )
    )
    return slopes.join(test_errors, "agent_name", "left").selectExpr(
        "agent_name",
        "n_train",
        "coalesce(n_test, 0) AS n_test",
        "tokens_per_char",
        "fitted_mae",
        "rule_mae",
    )
