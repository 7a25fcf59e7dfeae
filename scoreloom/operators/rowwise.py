"""Apply a user-defined Python function to rows, transferring them to and from Python in Arrow batches."""

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 2000


def map_rows(
    df: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply a generator function to each partition's rows as dicts, keeping the output columns in `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(row for batch in batches for row in batch.to_pylist())
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def format_error(error: Exception) -> str:
    """Format an exception from a user-defined function as the row's error message."""
    return f"{type(error).__name__}: {error}"
