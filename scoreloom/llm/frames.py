"""Small DataFrame and Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.skew import top_n_per_group


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; inside a lambda, Spark would re-evaluate it for every element."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def version() -> Column:
    """Return a short hash of `text` that distinguishes different texts with the same id."""
    return F.hash("text")


def select_identified_docs(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text` for documents with a non-null id."""
    doc_id = F.col("doc_id")
    return docs.filter(doc_id.isNotNull()).select(
        doc_id.cast("long"), version().alias("version"), "text"
    )


def document_join_condition(struct_col: str) -> Column:
    """Return a null-safe condition that joins a document to a struct column holding its `doc_id` and `version`."""
    return F.col("doc_id").eqNullSafe(
        F.col(struct_col)["doc_id"]
    ) & version().eqNullSafe(F.col(struct_col)["version"])


def pack_other_columns(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack all columns except `exclude_cols` into a `row` struct to avoid name collisions with operator columns."""
    return F.struct(
        *[
            F.col(f"`{name.replace('`', '``')}`")
            for name in df.drop(*exclude_cols).columns
        ]
    ).alias("row")


def fetch_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Join `text`, and the other document columns as `row`, onto `doc_keys`, which is unique by `doc_id` and `version`.

    Documents are deduplicated first. The deduplication and the join share a single shuffle of the texts.
    """
    join_key = F.concat_ws("/", "version", "doc_id").alias("identity")
    keyed = docs.select(
        "doc_id", version().alias("version"), "text", pack_other_columns(docs, "text")
    )
    deduplicated = top_n_per_group(
        keyed.select(join_key, "text", "row"), ["identity"], [F.lit(0)]
    )
    return deduplicated.join(doc_keys.select(join_key, "*"), "identity").drop(
        "identity"
    )


def sample_by_hash(
    df: DataFrame, key: Column, total_rows: int, sample_size: int
) -> DataFrame:
    """Sample about `sample_size` of `total_rows` rows (all, if there are fewer), deterministically by hashing `key`."""
    return df.filter(F.pmod(F.xxhash64(key), F.lit(max(total_rows, 1))) < sample_size)
