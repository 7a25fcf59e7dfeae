"""Cluster file system helpers and crash-safe replacement of folder contents."""

import re
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from scoreloom.session import new_work_folder

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8}T\d{6})-[0-9a-f]{8}")


class FileSystem:
    """Minimal wrapper around the Hadoop FileSystem API. None of its methods delete data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority, as the catalog reports it."""
        hadoop_path = self._path(path)
        return hadoop_path.makeQualified(
            self._files.getUri(), self._files.getWorkingDirectory()
        ).toString()

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def names(self, path: str) -> list[str]:
        """Return the sorted names of the entries directly under a path."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        )

    def partition_folders(self, path: str) -> list[str]:
        """Return the names of the `column=value` folders directly under a path."""
        return [name for name in self.names(path) if "=" in name]

    def move(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)


class ScratchFolder(FileSystem):
    """A new, randomly named folder. This run owns all its contents, so it is the only place files are deleted."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._own = new_work_folder(spark, purpose)
        super().__init__(spark, self._own)

    @property
    def path(self) -> str:
        return self._own

    def erase_superseded(self, retention: timedelta) -> None:
        for folder in list_superseded_versions(self._spark, self._own, retention):
            self._files.delete(self._path(folder), True)


class VersionedFolder:
    """A folder that is replaced, in full or by partition, through staging and renaming.

    Spark's overwrite modes delete the old files before the new ones are in place, so a crash in between
    loses data. Here new data is staged, then committed by a single rename to `pending`. `finish` moves it
    into place and is safe to rerun after any interruption. The replaced data is retained at
    `_versions/<name>/<time>/previous`. Assumes a single writer and atomic renames.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = f"{parent}/{name}"
        self.files = FileSystem(spark, parent)
        self._versions = f"{parent}/_versions/{name}"
        self._pending = f"{self._versions}/pending"

    def locate(self, partitions: Iterable[str] | None = None) -> dict[str, list[str]]:
        """Return the current data paths, optionally limited to `partitions`, grouped by base path."""
        pending_full = f"{self._pending}/whole"
        pending_parts = f"{self._pending}/parts"
        base = pending_full if self.files.exists(pending_full) else self.path
        staged = self.files.partition_folders(pending_parts)
        if partitions is None and not staged:
            return {base: [base]}
        base_paths = dict.fromkeys(
            self.files.partition_folders(base), base
        ) | dict.fromkeys(staged, pending_parts)
        paths_by_base: dict[str, list[str]] = {}
        for name in sorted(
            base_paths if partitions is None else base_paths.keys() & set(partitions)
        ):
            paths_by_base.setdefault(base_paths[name], []).append(
                f"{base_paths[name]}/{name}"
            )
        return paths_by_base

    def all_versions(self) -> list[str]:
        """Return the paths of the live folder and of all past and pending versions."""
        return [
            self.path,
            *(
                f"{self._versions}/{version}"
                for version in self.files.names(self._versions)
            ),
        ]

    def replace(self, write: Callable[[str], None]) -> None:
        """Replace all contents with the output of `write`, which is called with a staging path."""
        staging_path = self._new_version()
        write(f"{staging_path}/whole")
        self._publish(staging_path)

    def replace_partitions(
        self, write: Callable[[str], None], emptied: Iterable[str] = ()
    ) -> None:
        """Replace the partitions that `write` produces, and truncate any others listed in `emptied`."""
        self.finish()
        if not self.files.exists(self.path):
            self.replace(write)
            return
        staging_path = self._new_version()
        write(f"{staging_path}/parts")
        for name in set(emptied).difference(
            self.files.partition_folders(f"{staging_path}/parts")
        ):
            self.files.make_folder(f"{staging_path}/parts/{name}")
        self._publish(staging_path)

    def finish(self) -> None:
        """Complete the pending replacement, if there is one."""
        if not self.files.exists(self._pending):
            return
        backup_path = f"{self._pending}/previous"
        if self.files.exists(f"{self._pending}/whole"):
            self._exchange(f"{self._pending}/whole", self.path, backup_path)
        if staged := self.files.partition_folders(f"{self._pending}/parts"):
            self.files.make_folder(backup_path)
        for name in staged:
            self._exchange(
                f"{self._pending}/parts/{name}",
                f"{self.path}/{name}",
                f"{backup_path}/{name}",
            )
        self.files.move(self._pending, self._new_version())

    def _publish(self, staging_path: str) -> None:
        self.finish()
        self.files.move(staging_path, self._pending)
        self.finish()

    def _exchange(self, staging_path: str, live_path: str, backup_path: str) -> None:
        if self.files.exists(live_path):
            self.files.move(live_path, backup_path)
        self.files.move(staging_path, live_path)

    def _new_version(self) -> str:
        return f"{self._versions}/{datetime.now(UTC):{_TIMESTAMP_FORMAT}}-{uuid.uuid4().hex[:8]}"


def list_superseded_versions(
    spark: SparkSession, parent: str, retention: timedelta
) -> list[str]:
    """List the `previous` folders of replacements under `parent` that completed at least `retention` ago.

    Only a completed replacement has both a timestamped name and a `previous` folder, so live, pending and
    in-progress data is never included.
    """
    fs = FileSystem(spark, parent)
    versions_path = f"{parent}/_versions"
    cutoff = f"{datetime.now(UTC) - retention:{_TIMESTAMP_FORMAT}}"
    candidates = (
        f"{versions_path}/{name}/{version}/previous"
        for name in fs.names(versions_path)
        for version in fs.names(f"{versions_path}/{name}")
        if (match := _VERSION_NAME_PATTERN.fullmatch(version)) and match[1] <= cutoff
    )
    return list(filter(fs.exists, candidates))
