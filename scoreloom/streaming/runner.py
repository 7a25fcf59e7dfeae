"""Configure and start streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreloom.sources.tables import Store, Table


@dataclass(frozen=True)
class Pace:
    """Micro-batch settings. Without a trigger `interval` (e.g. '1 minute'), the job processes available data and stops.

    The job compacts its changelog tables every `compact_every` batches to remove superseded rows.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    compact_every: int = 1440


def start(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: Store,
    config: Pace,
    changelog_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch and its ID, checkpointing in the output folder for restart recovery."""

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id)
        if (batch_id + 1) % config.compact_every == 0:
            for table in changelog_tables:
                table.compact()

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_and_compact)
        .option("checkpointLocation", f"{output.folder}/_progress/{name}")
        .trigger(**trigger)
        .start()
    )
