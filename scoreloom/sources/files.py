"""File I/O for JSON Lines evaluation sets and the JSON data used by agent tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.skew import GroupOrdering
from scoreloom.session import checkpoint
from scoreloom.sources.folders import VersionedFolder


class SetFolder:
    """Evaluation sets stored as one JSON Lines file per agent, at `<folder>/sets/agent_name=<agent>/`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = VersionedFolder(spark, str(folder).rstrip("/"), "sets")

    @property
    def path(self) -> str:
        return self._folder.path

    def write(self, records: DataFrame) -> None:
        """Overwrite the set of each `agent_name` in `records`, sorted by `ordinal`. Other sets are unchanged.

        A generated set has three lines per city listed in a single agent config row, so it fits in one task.
        """
        num_partitions = self.spark.sparkContext.defaultParallelism
        repartitioned_df = records.repartition(num_partitions, F.xxhash64("agent_name"))
        sorted_df = repartitioned_df.sortWithinPartitions("agent_name", "ordinal")
        self._folder.replace_partitions(sorted_df.write.partitionBy("agent_name").json)

    def read_records(self, schema_ddl: str) -> DataFrame:
        """Read the stored records with the given DDL schema, plus `agent_name`."""
        self._folder.finish()
        reader = self.spark.read.schema(f"{schema_ddl}, agent_name string").option(
            "mode", "FAILFAST"
        )
        return _restore_empty_agent_names(reader.json(self.path))

    def read_lines(self, agent: str | None = None) -> DataFrame:
        """Read the numbered lines of one agent's set, or of all sets. Raise if the set is missing."""
        self._folder.finish()
        lines = _restore_empty_agent_names(
            _read_text(self.spark, self.path, "raw_line string, agent_name string")
        )
        if agent is not None:
            lines = lines.filter(F.col("agent_name") == agent)
            if lines.isEmpty():
                raise FileNotFoundError(
                    f"There is no evaluation set for {agent} in {self.path}."
                )
        return _with_line_numbers(lines.withColumn("set_id", file_set_id()))


def file_set_id() -> Column:
    """Return the `set_id` of an agent's set file, computed as a hash of `agent_name`."""
    return F.xxhash64("agent_name")


def read_set_file(spark: SparkSession, path: str, agent: str, set_id: int) -> DataFrame:
    """Read an uploaded file as `eval_set_lines` rows. Raise if the file is missing."""
    lines = _read_text(spark, path, "raw_line string")
    return _with_line_numbers(
        lines.withColumns(
            {"agent_name": F.lit(agent), "set_id": F.lit(set_id).cast("bigint")}
        )
    )


def read_tool_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read a folder's JSON files as `tool_data` rows, with `data_file` set to `prefix` plus the file name."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    name = F.concat(F.lit(prefix), F.substring_index("path", "/", -1))
    return files.select(name.alias("data_file"), F.expr("CAST(content AS string)"))


def _read_text(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read lines with a `place` sort key that preserves file order, even when a file is split across tasks."""
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return (
        spark.read.schema(schema_ddl)
        .option("lineSep", "\n")
        .text(path)
        .withColumn("place", sort_key)
    )


def _restore_empty_agent_names(df: DataFrame) -> DataFrame:
    """Restore empty `agent_name` partition values, which Spark reads back as null."""
    return df.fillna({"agent_name": ""})


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    numbered_df = GroupOrdering(["set_id"], ["place"]).numbered(
        checkpoint(lines), "line_no"
    )
    return numbered_df.select("set_id", "line_no", "agent_name", "raw_line")
