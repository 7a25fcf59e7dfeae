"""Plain Parquet tables in a folder, with read, append and upsert operations."""

import functools
import json
import logging
import secrets
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from scoreloom import session
from scoreloom.functions.dates import utc_date, utc_month
from scoreloom.functions.numbers import whole_number
from scoreloom.operators.sieve import KeyFilter
from scoreloom.operators.skew import top_n_per_group, lookup
from scoreloom.schemas import TABLES, TableSpec
from scoreloom.sources.folders import (
    ScratchFolder,
    VersionedFolder,
    list_superseded_versions,
)

# Values of a table's partition column. Cardinality is bounded by the number of dates or buckets.
Partitions = Sequence[date | int | None]

BUCKETS = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Metadata columns that a changelog table stores in addition to its declared columns.
_LOG_COLUMNS = "batch_id bigint, logged_at timestamp, withdrawn boolean"
_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    # By default Spark ignores files more than a week older than the newest one, even if they have just arrived.
    "maxFileAge": "36500d",
}

_log = logging.getLogger(__name__)


class ScanBounds(NamedTuple):
    """The partitions and timestamp range, in microseconds, spanned by a set of rows."""

    partitions: Partitions
    first: int
    last: int

    def covers(self, timestamp_col: str, margin: timedelta = timedelta()) -> Column:
        """Build a range predicate on a timestamp column, so Parquet statistics can skip files outside the range."""
        margin_us = margin // timedelta(microseconds=1)
        lower, upper = (
            F.timestamp_micros(F.lit(bound))
            for bound in (self.first - margin_us, self.last + margin_us)
        )
        return F.col(timestamp_col).between(lower, upper)


class Table:
    """A table stored at `<folder>/<name>.parquet`.

    Any Parquet file or folder with the declared columns can be read. Call `prepare` before writing.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = VersionedFolder(spark, folder, f"{spec.name}.parquet")
        self._definition = f"{folder}/_definitions/{spec.name}.json"
        self._names = f"{folder}/_definitions/{spec.name}.names"
        self._stored_columns = (
            f"{spec.columns}, {_LOG_COLUMNS}" if spec.log_key else spec.columns
        )

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        return self._folder.files.exists(self._definition) or self._folder.files.exists(
            self.path
        )

    def prepare(self) -> "Table":
        """Create the table if it does not exist, and complete any interrupted replacement."""
        fs = self._folder.files
        if fs.exists(self._definition):
            existing_spec = self.stored_spec()
            if (existing_spec.schema, existing_spec.partition) != (
                self.spec.schema,
                self.spec.partition,
            ):
                raise ValueError(
                    f"{self.path} was created with other columns or partitions."
                )
        elif fs.exists(self.path):
            raise ValueError(
                f"{self.path} was written by another tool. Copy it into a new store to change it."
            )
        else:
            definition = {
                "columns": " ".join(self.spec.columns.split()),
                "partition": self.spec.partition,
            }
            fs.create_text(self._definition, json.dumps(definition))
        self._folder.finish()
        fs.make_folder(self.path)
        return self

    def stored_spec(self) -> TableSpec:
        """Load the spec that the table was created with."""
        return TableSpec(
            self.spec.name, **json.loads(self._folder.files.read_text(self._definition))
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to `partitions`. Files in other partitions are not listed."""
        df = self._read_files(partitions)
        return (
            self._newest(df).select(self.spec.schema.names) if self.spec.log_key else df
        )

    def read_all_versions(self) -> DataFrame:
        """Read all retained files, including superseded versions, without partition values."""
        return (
            self._reader()
            .option("recursiveFileLookup", True)
            .parquet(*self._folder.all_versions())
        )

    def read_from(self, start_date: date) -> DataFrame:
        """Read partitions on or after `start_date`, or all rows if another tool wrote the table unpartitioned."""
        partition_col = F.col(self.spec.partition)
        return self.read().filter(
            partition_col.isNull() | (partition_col >= start_date)
        )

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's existing and new files, without the partition column.

        When the library rewrites a partition, a listed file disappears and its remaining rows arrive in a new one, so
        missing files are ignored. For a table written by another tool, a missing file is an error.
        """
        reader = self.spark.readStream.schema(self.spec.columns).options(
            **_STREAM_OPTIONS
        )
        reader = reader.option(
            "ignoreMissingFiles", self._folder.files.exists(self._definition)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark can only stream from a single file if the path is a glob pattern.
        parent, name = self.path.rsplit("/", 1)
        return reader.parquet(f"{parent}/{{{name}}}").drop(*self._partition_columns)

    def partitions(self) -> Partitions:
        """List the partition values of a prepared, partitioned table."""
        values = (
            name.partition("=")[2]
            for name in self._folder.files.partition_folders(self.path)
        )
        parse = int if self.spec.bucketed_by else date.fromisoformat
        return [None if value == _NULL_PARTITION else parse(value) for value in values]

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct partition values of `df`. An unpartitioned table has a single partition, None."""
        return [
            row[0] for row in df.select(self._partition_value()).distinct().collect()
        ]

    def falls_on(self, partitions: Partitions) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        if not self.spec.partition or not partitions:
            return F.lit(bool(partitions))
        literal_template = "{}" if self.spec.bucketed_by else "DATE '{}'"
        in_list = ", ".join(
            "NULL" if value is None else literal_template.format(value)
            for value in partitions
        )
        partition_col = self.spec.partition
        return F.expr(
            f"IF({partition_col} IS NULL, {None in partitions}, ({partition_col} IN ({in_list})) IS TRUE)"
        )

    def missing_required(self) -> Column:
        """Return the name of the first required column that is null in each row, or null if there is none."""
        when_clauses = " ".join(
            f"WHEN {name} IS NULL THEN '{name}'" for name in self.spec.required
        )
        return F.expr(f"CASE {when_clauses} END")

    def acceptable(self, df: DataFrame) -> DataFrame:
        """Filter out rows with a null in any required column."""
        return df.filter(self.missing_required().isNull())

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows for evenly sized files: one task per small partition, several per large one."""
        rebalanced_df = df.hint("rebalance", *self._partition_columns)
        sort_cols = [*self._partition_columns, *self.spec.sort_by]
        return (
            rebalanced_df.sortWithinPartitions(sort_cols)
            if sort_cols
            else rebalanced_df
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. A null in a required column fails the write and appends nothing."""
        self._write(self.arrange(self._conform(df)), self.path)
        self._refresh_names()

    def append_new(
        self, df: DataFrame, key_cols: Sequence[str], time_col: str | None = None
    ) -> ScanBounds:
        """Append rows whose key is not yet in their partition, and return the scan bounds of all input rows.

        Pass `time_col` if rows with the same key share a timestamp, so only files overlapping in time are scanned.
        """
        bounds = self.extent_of(df, time_col)
        if bounds.partitions and self._may_hold_rows(bounds.partitions):
            existing_df = self.read(bounds.partitions).filter(
                bounds.covers(time_col) if time_col else F.lit(True)
            )
            # Semi-join the existing keys first, so Spark can broadcast a small batch instead of shuffling whole days.
            existing_keys = existing_df.select(*key_cols).join(
                df.select(*key_cols), list(key_cols), "left_semi"
            )
            self.append(df.join(existing_keys, list(key_cols), "left_anti"))
        elif bounds.partitions:
            self.append(df)
        return bounds

    def extent_of(self, df: DataFrame, time_col: str | None = None) -> ScanBounds:
        """Compute the partitions and timestamp range that `df` spans."""
        micros = F.unix_micros(time_col) if time_col else F.lit(0)
        partition_stats = (
            df.groupBy(self._partition_value())
            .agg(F.min(micros), F.max(micros))
            .collect()
        )
        partitions, min_times, max_times = (
            zip(*partition_stats) if partition_stats else ((), [0], [0])
        )
        return ScanBounds(list(partitions), min(min_times), max(max_times))

    def log_changes(self, df: DataFrame, batch_id: int) -> None:
        """Append new row versions to a changelog; `withdrawn` rows act as tombstones. Replaying a batch is safe."""
        self.append(
            df.withColumns(
                {"batch_id": F.lit(batch_id), "logged_at": F.current_timestamp()}
            )
        )

    def compact(self) -> None:
        """Remove superseded row versions and tombstones from a changelog, rewriting only the affected partitions."""
        outdated = F.expr("count(*) > 1 OR bool_or(withdrawn)").alias("outdated")
        keys = (
            self._read_files()
            .groupBy(self.spec.partition, *self.spec.log_key)
            .agg(outdated)
            .filter("outdated")
        )
        if affected_partitions := [
            row[0] for row in keys.select(self.spec.partition).distinct().collect()
        ]:
            self.overwrite(
                self._newest(self._read_files(affected_partitions)), affected_partitions
            )

    def overwrite(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Atomically overwrite the table or the given partitions. `df` may be derived from the table itself."""
        write = functools.partial(self._write, self.arrange(self._conform(df)))
        if self.spec.partition and partitions is not None:
            self._folder.replace_partitions(
                write, emptied=self._partition_folders(partitions)
            )
        else:
            self._folder.replace(write)
        self._refresh_names()

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> Partitions:
        """Upsert rows by key within the partitions that `df` spans, and return those partitions."""
        if partitions := self.partitions_of(df):
            self.replace(df.select(*key_cols), df, partitions)
        return partitions

    def replace(
        self,
        keys: DataFrame,
        df: DataFrame,
        partitions: Partitions | None = None,
        arranged: bool = False,
    ) -> None:
        """Replace the rows matching `keys` with `df`, searching `partitions` if given or else the whole table.

        Only partitions containing a match are rewritten. Rows for other partitions are appended, without
        another shuffle if they are already `arranged`.
        """
        incoming_df = self._conform(df)
        affected_partitions = self._partitions_matching(keys, partitions)
        if affected_partitions:
            self._rewrite(
                affected_partitions,
                keys,
                incoming_df.filter(self.falls_on(affected_partitions)),
            )
        if self.spec.partition or not affected_partitions:
            append_df = incoming_df.filter(~self.falls_on(affected_partitions))
            self._write(append_df if arranged else self.arrange(append_df), self.path)
            self._refresh_names()

    def delete(self, keys: DataFrame) -> None:
        """Delete rows that match `keys` on all of its columns, rewriting only the affected partitions."""
        if affected_partitions := self._partitions_matching(keys):
            self._rewrite(affected_partitions, keys)

    def register(self, namespace: str) -> None:
        """Register the table in the session catalog as an external table that is refreshed after every write."""
        name = f"{namespace}.{self.spec.name}"
        fs = self._folder.files
        self.prepare()
        if not self.spark.catalog.tableExists(name):
            columns = self.spec.columns.replace(" NOT NULL", "")
            partition_clause = (
                f"PARTITIONED BY ({self.spec.partition})" if self.spec.partition else ""
            )
            location = fs.qualified(self.path).replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} LOCATION '{location}'"
            )
        table_info = dict(
            row[:2] for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        )
        if fs.qualified(table_info.get("Location", "/")) != fs.qualified(self.path):
            raise ValueError(f"{name} already names something else.")
        fs.make_folder(f"{self._names}/name={name}")
        self._refresh_names()

    def _refresh_names(self) -> None:
        for entry in self._folder.files.partition_folders(self._names):
            if self.spark.catalog.tableExists(name := entry.removeprefix("name=")):
                if self.spec.partition:
                    self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
                self.spark.catalog.refreshTable(name)

    def _read_files(self, partitions: Partitions | None = None) -> DataFrame:
        folders = (
            self._partition_folders(partitions)
            if self.spec.partition and partitions is not None
            else None
        )
        dfs = [
            (
                self._reader().parquet(base)
                if paths == [base]
                else self._reader().option("basePath", base).parquet(*paths)
            )
            for base, paths in self._folder.locate(folders).items()
        ]
        return (
            functools.reduce(DataFrame.unionByName, dfs)
            if dfs
            else self._reader().parquet().limit(0)
        )

    def _newest(self, changelog_df: DataFrame) -> DataFrame:
        order_by = [F.desc("batch_id"), F.desc("logged_at")]
        latest_df = top_n_per_group(
            changelog_df, [self.spec.partition, *self.spec.log_key], order_by
        )
        return latest_df.filter("withdrawn IS NOT TRUE")

    def _may_hold_rows(self, partitions: Partitions | None) -> bool:
        """Check from folder names alone whether the partitions may contain rows, which often avoids a Spark job."""
        if not self.spec.partition:
            return True
        return any(
            partitions is None or value in partitions for value in self.partitions()
        )

    def _partitions_matching(
        self, keys: DataFrame, partitions: Partitions | None = None
    ) -> Partitions:
        if not self._may_hold_rows(partitions):
            return []
        partition_col = self._partition_value().alias("_partition")
        existing_keys = (
            self.read(partitions).select(*keys.columns, partition_col).distinct()
        )
        matched_df = lookup(existing_keys, keys, keys.columns, "left_semi")
        return [row[0] for row in matched_df.select("_partition").distinct().collect()]

    def _rewrite(
        self,
        partitions: Partitions,
        delete_keys: DataFrame,
        insert_df: DataFrame | None = None,
    ) -> None:
        _log.info("Rewriting %d partition(s) of %s.", len(partitions), self.path)
        df = self.read(partitions)
        retained_df = lookup(
            df, KeyFilter(delete_keys).keys, delete_keys.columns, "left_anti"
        ).select(df.columns)
        self.overwrite(
            retained_df if insert_df is None else retained_df.unionByName(insert_df),
            partitions,
        )

    def _write(self, df: DataFrame, path: str) -> None:
        # With the default attempt ID, the commit would also publish the output of a killed job's completed tasks.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy(self._partition_columns).parquet(path)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema. NaN values and missing optional columns become null."""
        if self.spec.dated_by or self.spec.bucketed_by:
            df = df.withColumn(self.spec.partition, self._partition_value())
        source_fields = {field.name: field for field in df.schema}
        target_schema = (
            StructType.fromDDL(self._stored_columns)
            if self.spec.log_key
            else self.spec.schema
        )
        return df.select(
            [
                self._conformed(field, source_fields.get(field.name))
                for field in target_schema
            ]
        )

    def _conformed(self, target: StructField, source: StructField | None) -> Column:
        name = target.name
        target_type = target.dataType.simpleString()
        source_expr = name if source else "NULL"
        if isinstance(target.dataType, DoubleType):
            value = F.expr(f"nanvl(CAST({source_expr} AS double), NULL)")
        elif (
            source
            and isinstance(target.dataType, IntegralType)
            and not isinstance(source.dataType, IntegralType)
        ):
            value = whole_number(F.col(name).cast("string"), target_type)
        else:
            value = F.expr(f"CAST({source_expr} AS {target_type})")
        if not target.nullable:
            value = F.coalesce(
                value,
                F.expr(f"raise_error('{self.spec.name}.{name} must not be null')"),
            )
        return value.alias(name)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._stored_columns)

    @property
    def _partition_columns(self) -> list[str]:
        return [self.spec.partition] if self.spec.partition else []

    def _partition_value(self) -> Column:
        if self.spec.dated_by:
            return (
                utc_month(self.spec.dated_by)
                if self.spec.monthly
                else utc_date(self.spec.dated_by)
            )
        if self.spec.bucketed_by:
            return F.expr(f"pmod(hash(bigint({self.spec.bucketed_by})), {BUCKETS})")
        return F.col(self.spec.partition) if self.spec.partition else F.lit(None)

    def _partition_folders(self, partitions: Partitions) -> list[str]:
        return [
            f"{self.spec.partition}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        ]


class Store:
    """A folder of tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = session.configure(spark)
        self.folder = str(folder).rstrip("/")

    @staticmethod
    def scratch(spark: SparkSession, purpose: str) -> "ScratchStore":
        """Create an empty store in the shared work folder."""
        return ScratchStore(spark, purpose)

    def table(self, table: TableSpec | str) -> Table:
        """Return the table for a spec, or a standard table by name."""
        return Table(
            self.spark, self.folder, TABLES[table] if isinstance(table, str) else table
        )

    def read(self, table: TableSpec | str) -> DataFrame:
        return self.table(table).read()

    def register_views(self) -> None:
        """Register the current contents of each existing standard table as a temp view for `spark.sql`."""
        for table in map(self.table, TABLES):
            if table.exists():
                table.read().createOrReplaceTempView(table.spec.name)

    def superseded(self, retention: timedelta) -> list[str]:
        """List folders whose rows were replaced or deleted at least `retention` ago. No table still needs them."""
        return list_superseded_versions(self.spark, self.folder, retention)

    def load_from(self, source: "Store", specs: Iterable[TableSpec]) -> "Store":
        """Append all rows of the given tables from another store, creating the tables as needed."""

        def load_table(spec: TableSpec) -> None:
            self.table(spec).prepare().append(source.read(spec))

        session.run_concurrently(
            self.spark, *(functools.partial(load_table, spec) for spec in specs)
        )
        return self


class ScratchStore(Store):
    """A temporary store owned by the current run. The library never deletes files from any other kind of store."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._scratch = ScratchFolder(spark, purpose)
        super().__init__(spark, self._scratch.path)

    def erase_superseded(self, retention: timedelta) -> None:
        """Delete the folders listed by `superseded`."""
        self._scratch.erase_superseded(retention)
