"""Removing byte ranges from documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.frames import document_join_condition, let


def text_bytes() -> Column:
    """Return the UTF-8 bytes of `text`, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def apply_cuts(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add the columns `removed` (merged byte ranges) and `kept` (the bytes outside them) to `docs`.

    `cuts` has `doc_id`, `version` and half-open ranges from `start` to `end`, which may overlap.
    """
    endpoints = cuts.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    ranges = let(
        F.struct("starts", "ends"),
        lambda bounds: _merge_ranges(bounds["starts"], bounds["ends"]),
    )
    ranges_by_document = endpoints.select(
        F.struct("doc_id", "version", ranges.alias("runs")).alias("removed")
    )
    return (
        docs.drop("removed", "kept")
        .join(ranges_by_document, document_join_condition("removed"), "left")
        .withColumn("removed", F.coalesce("removed.runs", F.array()))
        .withColumn(
            "kept",
            let(
                text_bytes(), lambda data: _bytes_outside_ranges(data, F.col("removed"))
            ),
        )
    )


def _merge_ranges(starts: Column, ends: Column) -> Column:
    """Merge ranges given independently sorted starts and ends; a range ends wherever `starts[i + 1] > ends[i]`."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _bytes_outside_ranges(data: Column, ranges: Column) -> Column:
    gaps = F.zip_with(
        F.array_prepend(ranges["end"], 0),
        F.array_append(ranges["start"], F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    # Casting between binary and string is lossless, even when a range splits a multi-byte character.
    return F.array_join(gaps, "").cast("binary")
