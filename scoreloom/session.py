"""Spark session setup, the shared work folder and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Duplicate keys are valid JSON; the last value wins. This is the only setting that affects results.
_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

_DEFAULT_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile generated methods larger than this, and would interpret them for every row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One evaluation generates more classes than the default 100, which a stream would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let AQE choose the partition count of a cached micro-batch based on its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
_LOCAL_SESSION_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    # Local tables are small, but scoring still benefits from running on multiple cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Listing a local folder is faster than launching a task for it, and opening a file is cheap.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create a tuned one. Without `master`, cluster and sizing come from spark-submit."""
    if active := SparkSession.getActiveSession():
        return configure(active)
    config = dict(_DEFAULT_SESSION_CONFIG)
    if master:
        config |= {"spark.master": master} | (
            _LOCAL_SESSION_CONFIG if _is_local(master) else {}
        )
    return configure(
        SparkSession.builder.appName("scoreloom")
        .config(map=config | dict(overrides or {}))
        .getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys unless the session already sets that option. Other settings are unchanged."""
    if spark.conf.get(_DUPLICATE_JSON_KEYS, None) is None:
        spark.conf.set(_DUPLICATE_JSON_KEYS, "true")
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="scoreloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike `checkpoint`, this gives accurate size statistics and column pruning."""
    path = new_work_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")
