"""Pre-filter large tables with a broadcast semi join on a small key set before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_KEYS = 50_000
MAX_KEY_BYTES = 8 << 20


class KeyFilter:
    """A filter that collects distinct keys and broadcasts them if they fit within the size limits.

    A nightly job or micro-batch needs only a small fraction of tables that span years. Spark cannot
    estimate that selectivity in advance and would otherwise shuffle the full tables.
    """

    def __init__(self, keys: DataFrame):
        collected_keys = keys.distinct().limit(MAX_KEYS + 1).toArrow()
        self.is_small = (
            len(collected_keys) <= MAX_KEYS and collected_keys.nbytes <= MAX_KEY_BYTES
        )
        self.keys = (
            F.broadcast(keys.sparkSession.createDataFrame(collected_keys, keys.schema))
            if self.is_small
            else keys
        )

    def sift(self, df: DataFrame, on: str) -> DataFrame:
        """Semi-join `df` to the keys if they can be broadcast. A downstream join must still enforce the match."""
        return df.join(self.keys, on, "left_semi") if self.is_small else df
