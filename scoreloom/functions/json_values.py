"""Typed accessors for JSON with an unknown schema, using Spark's VARIANT type.

The accessors take a SQL expression that evaluates to a VARIANT, such as `at("usage.input_tokens")`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numbers import whole_number

_WHITESPACE = r"[ \t\r\n]*+"
_TOKEN = r""""[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{},:]|[^\[\]{},:" \t\r\n]++"""
_EMPTY_VALUES = (
    "null",
    "false",
    r"-?0(?:\.0+)?(?:[eE][+-]?\d+)?",
    '""',
    rf"\[{_WHITESPACE}\]",
    rf"\{{{_WHITESPACE}\}}",
)


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into the `document` column read by `at`; null unless the input is exactly one JSON value.

    Spark's parsers stop after the first value and so accept '42 apples'. To detect trailing content, the input is
    parsed as `[<text>,<its hash>]`: the hash is the second element only if the whole input was consumed.
    """
    parsed_with_hash = F.expr(
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    validated = F.expr(
        f"IF(try_variant_get(document, '$[1]', 'bigint') = xxhash64({json_col}), document, NULL)"
    )
    return df.withColumn("document", parsed_with_hash).withColumn("document", validated)


def at(path: str = "", as_type: str = "variant") -> str:
    """Build SQL that extracts a dotted path from `document`, yielding null if it is missing or the cast fails."""
    return f"try_variant_get(document, '$[0]{path and '.'}{path}', '{as_type}')"


def is_object(json_col: str) -> Column:
    """Check whether `document`, parsed from `json_col`, is a JSON object."""
    return F.isnotnull("document") & F.col(json_col).rlike(rf"\A{_WHITESPACE}\{{")


def is_empty(json_col: str) -> Column:
    """Check whether the column is null or holds a falsy JSON value: null, false, 0, "", [] or {}."""
    return F.isnull(json_col) | F.col(json_col).rlike(
        rf"\A{_WHITESPACE}(?:{'|'.join(_EMPTY_VALUES)}){_WHITESPACE}\z"
    )


def string(variant_sql: str) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.expr(
        f"IF(schema_of_variant({variant_sql}) = 'STRING', CAST({variant_sql} AS string), NULL)"
    )


def number(variant_sql: str) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    type_name = f"substring_index(schema_of_variant({variant_sql}), '(', 1)"
    return F.expr(
        f"IF({type_name} IN ('BIGINT', 'DECIMAL', 'DOUBLE'), CAST({variant_sql} AS double), NULL)"
    )


def integer(variant_sql: str) -> Column:
    """Return the value if it is a JSON integer, otherwise null."""
    return F.expr(
        f"IF(schema_of_variant({variant_sql}) = 'BIGINT', CAST({variant_sql} AS bigint), NULL)"
    )


def count_at(path: str) -> Column:
    """Extract the value at `path` as an integer, accepting any JSON number or numeric string."""
    return whole_number(F.expr(at(path, "string")))


def raw_json_at(json_col: str, *path: str | int | Column) -> Column:
    """Extract the raw JSON at a path of keys and indices, preserving tokens verbatim but dropping the whitespace
    between them. `json_col` must contain valid JSON.

    Spark's built-in functions reformat numbers and escape emoji. To avoid that, build an index that replaces each
    value with `[first token position, members, last token position]`, look up the path in it, and concatenate the
    original tokens in that span.
    """
    path_segments = [
        F.format_string("[1].%s" if isinstance(key, str) else "[1][%s]", F.lit(key))
        for key in path
    ]

    def extract_value(tokens: Column) -> Column:
        def to_index_fragment(token: Column, pos: Column) -> Column:
            return (
                F.when(token.isin("[", "{"), F.format_string("[%s,%s", pos, token))
                .when(token.isin("]", "}"), F.format_string("%s,%s]", token, pos))
                .when(token.isin(",", ":") | (F.get(tokens, pos + 1) == ":"), token)
                .otherwise(F.format_string("[%s,0,%s]", pos, pos))
            )

        span_index = F.try_parse_json(
            F.array_join(F.transform(tokens, to_index_fragment), "")
        )
        spans = F.array(
            F.try_variant_get(
                span_index, F.concat(F.lit("$"), *path_segments), "array<int>"
            )
        )
        return F.transform(
            spans,
            lambda span: F.array_join(
                F.slice(tokens, span[0] + 1, span[2] - span[0] + 1), ""
            ),
        )[0]

    return F.transform(
        F.array(F.regexp_extract_all(json_col, F.lit(_TOKEN), 0)), extract_value
    )[0]
