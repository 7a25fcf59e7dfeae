"""Joins and window computations that stay parallel under data skew."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from scoreloom.session import checkpoint

MAX_GROUP_ROWS_SETTING = "spark.scoreloom.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000
# For smaller range partitions, scheduling overhead outweighs the added parallelism.
_MIN_RANGE_ROWS = 1000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to an aggregated table while letting adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if each side of the join has its own shuffle and no downstream
    operator reuses it. An aggregation on the same keys on either side would share that shuffle; adding
    a redundant hash to the join keys prevents this. Small tables are still broadcast based on size.
    """
    key_hash = F.xxhash64(*on)
    joined = rows.withColumn("_key_hash", key_hash).join(
        table.withColumn("_key_hash", key_hash), ["_key_hash", *on], how
    )
    return joined.drop("_key_hash")


def top_n_per_group(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_column: str = "_place",
) -> DataFrame:
    """Return the top `n` rows per group, numbered in `rank_column`. Spark applies a group limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return (
        rows.withColumn(rank_column, row_number)
        .filter(f"{rank_column} <= {n}")
        .drop("_place")
    )


@dataclass(frozen=True)
class GroupOrdering:
    """Skew-aware windows over each `group` in ascending `order`. The sort key must be unique within a group.

    A window processes each group in a single task. This is the fastest plan when all groups are small, so
    group sizes are counted first. If any group exceeds `max_group_rows`, the rows are evenly
    range-partitioned instead, and each partition is offset by the total of the preceding ones.

    `sized_by` is an optional DataFrame that is cheaper to count and whose groups are at least as large.
    Grouping columns missing from it are ignored when counting.
    """

    group: Sequence[str]
    order: Sequence[str]
    sized_by: DataFrame | None = None

    def numbered(self, rows: DataFrame, output_column: str = "position") -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_total(rows, F.lit(1), output_column)

    def running_total(
        self,
        rows: DataFrame,
        amount: Column,
        output_column: str,
        total: str | None = None,
    ) -> DataFrame:
        """Add the inclusive cumulative sum of the non-null `amount` and, optionally, the group sum as `total`."""
        if self._has_large_group(rows):
            return self._running_total_by_range(rows, amount, output_column, total)
        window = self._window()
        sums = {
            output_column: F.sum(amount).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
        }
        if total:
            sums[total] = F.sum(amount).over(_unbounded_window(window))
        return rows.withColumns(sums)

    def looking_back(
        self,
        rows: DataFrame,
        lookback: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that depend on at most `lookback` preceding rows.

        Large groups are processed in overlapping blocks, each including the preceding `lookback` rows.
        """
        if not self._has_large_group(rows):
            return rows.withColumns(build_columns(self._window()))
        block_size = max(max_group_rows(rows.sparkSession), lookback)
        block_ids = F.explode(
            F.expr(
                f"sequence(_place div {block_size}, (_place + {lookback}) div {block_size})"
            )
        )
        return (
            self._running_total_by_range(rows, F.lit(1), "_place")
            .withColumn("_block", block_ids)
            .withColumns(
                build_columns(
                    Window.partitionBy(*self.group, "_block").orderBy("_place")
                )
            )
            .filter(f"_block = _place div {block_size}")
            .drop("_block", "_place")
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def _has_large_group(self, rows: DataFrame) -> bool:
        sizing_df = rows if self.sized_by is None else self.sized_by
        group_sizes = sizing_df.groupBy(
            [name for name in self.group if name in sizing_df.columns]
        ).count()
        return not group_sizes.filter(
            f"count > {max_group_rows(rows.sparkSession)}"
        ).isEmpty()

    def _running_total_by_range(
        self,
        rows: DataFrame,
        amount: Column,
        output_column: str,
        total: str | None = None,
    ) -> DataFrame:
        spark = rows.sparkSession
        n_rows = (rows if self.sized_by is None else self.sized_by).count()
        min_partitions = math.ceil(n_rows / max(max_group_rows(spark), _MIN_RANGE_ROWS))
        n_partitions = max(
            min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned = rows.repartitionByRange(
            n_partitions, *self.group, *self.order
        ).withColumns(
            {
                "_piece": F.struct(F.spark_partition_id().alias("_range"), *self.group),
                "_amount": amount,
            }
        )
        # Range boundaries are sampled, so checkpoint to ensure both uses below see the same partitioning.
        partitioned = checkpoint(partitioned)
        offset_window = Window.partitionBy(
            *(f"_piece.{column}" for column in self.group)
        ).orderBy("_piece._range")
        offsets = (
            partitioned.groupBy("_piece")
            .agg(F.sum("_amount").alias("_amount"))
            .select(
                "_piece",
                (F.sum("_amount").over(offset_window) - F.col("_amount")).alias(
                    "_before"
                ),
                F.sum("_amount").over(_unbounded_window(offset_window)).alias("_total"),
            )
        )
        local_window = (
            Window.partitionBy("_piece")
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sums = {output_column: F.col("_before") + F.sum("_amount").over(local_window)}
        if total:
            sums[total] = F.col("_total")
        return (
            partitioned.join(offsets, "_piece")
            .withColumns(sums)
            .drop("_piece", "_amount", "_before", "_total")
        )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
