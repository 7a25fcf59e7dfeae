"""Feeding Arrow batches of a bounded size to NumPy code inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.llm.texts import Texts, counts_to_offsets, run_starts

_SLICE_BYTES = 1 << 19


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches between rows into slices of about `slice_bytes` of `text`; yield the other columns and the texts."""
    for batch in batches:
        positions = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        edges = [*np.flatnonzero(run_starts(positions // slice_bytes)), len(batch)]
        for start, end in pairwise(edges):
            rows = batch.slice(start, end - start)
            yield rows.drop_columns("text"), Texts.of(rows["text"])
        # Python workers are reused, and Arrow's allocator would keep the most that each has ever needed.
        pa.default_memory_pool().release_unused()


def map_texts(
    function: Callable[[Texts], pa.Array],
    data_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """The column that `function` computes from the column `text`, one value for each text."""

    def apply(column: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": column})], slice_bytes)
        return pa.concat_arrays([function(texts) for _, texts in slices])

    return F.arrow_udf(apply, data_type)("text")


def append_columns(
    rows: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """`rows` followed by more columns."""
    return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | columns)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """`values` cut into one list for each pair of neighbouring bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by `key` into ones of about `min_rows` that never divide a key."""
    held, count = [], 0
    for batch in batches:
        if count >= min_rows:
            rest = int(
                np.searchsorted(
                    batch[key].to_numpy(), held[-1][key][-1].as_py(), "right"
                )
            )
            if rest < len(batch):
                yield pa.concat_batches([*held, batch.slice(0, rest)])
                held, count, batch = [], 0, batch.slice(rest)
        if len(batch):
            held.append(batch)
            count += len(batch)
    if held:
        yield pa.concat_batches(held)
