"""Tests for table append validation and the atomicity of rewrites when any step fails."""

import itertools
import math
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from scoreloom.schemas import TableSpec
from scoreloom.sources.folders import FileSystem
from scoreloom.sources.tables import Store

SCHEMA_DDL = "key string NOT NULL, n int, x double, day date"
PARTITIONED_SPEC = TableSpec("things", SCHEMA_DDL, partition="day")
UNPARTITIONED_SPEC = TableSpec("things", SCHEMA_DDL)
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
FRIDAY = date(2026, 1, 9)
EXISTING_ROWS = {
    ("a", MONDAY),
    ("b", MONDAY),
    ("c", TUESDAY),
    ("d", None),
    ("e", FRIDAY),
}


class SimulatedFailure(Exception):
    pass


def create_df(spark, rows):
    return spark.createDataFrame(list(rows), "key string, day date")


def content(table):
    rows = [tuple(row) for row in table.read().select("key", "day").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def filled(spark, folder, spec):
    table = Store(spark, folder).table(spec).prepare()
    table.append(create_df(spark, EXISTING_ROWS))
    return table


def test_append_resolves_columns_by_name_and_casts_integers(spark, tmp_path):
    table = Store(spark, tmp_path).table(PARTITIONED_SPEC).prepare()
    assert table.read().isEmpty()
    rows = [(math.nan, "2.5", "a", "ignored"), (1.5, "n/a", "b", "ignored")]
    table.append(
        spark.createDataFrame(rows, "x double, n string, key string, extra string")
    )
    assert sorted(map(tuple, table.prepare().read().collect())) == [
        ("a", 2, None, None),
        ("b", None, 1.5, None),
    ]


def test_change_log_returns_latest_rows_before_and_after_compaction(spark, tmp_path):
    table = (
        Store(spark, tmp_path)
        .table(TableSpec("things", SCHEMA_DDL, partition="day", log_key=("key",)))
        .prepare()
    )
    table.log_changes(create_df(spark, EXISTING_ROWS), 0)
    for _ in range(2):
        table.log_changes(
            create_df(spark, [("a", MONDAY), ("c", TUESDAY)]).selectExpr(
                "*", "7 AS n", "key = 'c' AS withdrawn"
            ),
            1,
        )
    unchanged_files = set(Path(table.path, f"day={FRIDAY}").iterdir())

    for rows_on_disk in (9, 4):
        assert {row.key: row.n for row in table.read().collect()} == {
            "a": 7,
            "b": None,
            "d": None,
            "e": None,
        }
        assert spark.read.parquet(table.path).count() == rows_on_disk
        table.compact()
    assert all(path.exists() for path in unchanged_files)


def test_null_in_required_column_fails_entire_append(spark, tmp_path):
    table = filled(spark, tmp_path, PARTITIONED_SPEC)
    with pytest.raises(SparkRuntimeException, match="things.key must not be null"):
        table.append(create_df(spark, [("z", MONDAY), (None, TUESDAY)]))
    assert content(table) == EXISTING_ROWS


def test_temporary_files_from_killed_append_are_not_committed(spark, tmp_path):
    table = filled(spark, tmp_path, PARTITIONED_SPEC)
    task_output_path = f"{table.path}/_temporary/0/task_202601050000_0001_m_000000"
    create_df(spark, [("z", MONDAY)]).write.partitionBy("day").parquet(task_output_path)
    table.append(create_df(spark, [("z", MONDAY)]))
    assert content(table) == EXISTING_ROWS | {("z", MONDAY)}


def test_missing_incompatible_and_externally_written_tables_raise(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(AnalysisException):
        store.read(UNPARTITIONED_SPEC)
    store.table(UNPARTITIONED_SPEC).prepare()
    with pytest.raises(ValueError, match="other columns or partitions"):
        store.table(PARTITIONED_SPEC).prepare()
    (tmp_path / "traces.parquet").mkdir()
    with pytest.raises(ValueError, match="another tool"):
        store.table("traces").prepare()


def test_delete_rewrites_only_matching_partitions_and_retains_old_files(
    spark, tmp_path
):
    table = filled(spark, tmp_path, PARTITIONED_SPEC)
    original_files = set(Path(table.path).rglob("part-*"))
    table.delete(
        create_df(spark, [("a", None), ("c", None), ("d", None)]).select("key")
    )

    assert content(table) == {("b", MONDAY), ("e", FRIDAY)}
    assert {path.parent.name for path in original_files if path.exists()} == {
        f"day={FRIDAY}"
    }
    assert {path.name for path in original_files} <= {
        path.name for path in tmp_path.rglob("part-*")
    }
    assert spark.read.parquet(table.path).count() == 2
    assert [
        row.key for row in table.read([FRIDAY, TUESDAY, date(2000, 1, 1)]).collect()
    ] == ["e"]


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=["by day", "flat"]
)
def test_append_new_and_upsert_are_idempotent(spark, tmp_path, spec):
    table = filled(spark, tmp_path, spec)
    for _ in range(2):
        table.append_new(create_df(spark, [("a", MONDAY), ("f", None)]), ["key"])
        table.upsert(
            create_df(spark, [("b", MONDAY), ("g", FRIDAY)]).selectExpr("*", "7 AS n"),
            ["key"],
        )
    assert content(table) == EXISTING_ROWS | {("f", None), ("g", FRIDAY)}
    assert {row.key for row in table.read().filter("n = 7").collect()} == {"b", "g"}


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=["by day", "flat"]
)
def test_delete_is_atomic_when_any_rename_fails(spark, tmp_path, monkeypatch, spec):
    delete_keys_df = create_df(spark, [("a", None), ("c", None)]).select("key")
    remaining_rows = EXISTING_ROWS - {("a", MONDAY), ("c", TUESDAY)}
    original_move = FileSystem.move

    for moves_allowed in itertools.count():
        table = filled(spark, tmp_path / str(moves_allowed), spec)
        move_counter = itertools.count()

        def move_or_fail(fs, source, target):
            if next(move_counter) == moves_allowed:
                raise SimulatedFailure
            original_move(fs, source, target)

        with monkeypatch.context() as patch:
            patch.setattr(FileSystem, "move", move_or_fail)
            try:
                table.delete(delete_keys_df)
                break
            except SimulatedFailure:
                assert content(table) == (
                    remaining_rows if moves_allowed else EXISTING_ROWS
                )
                assert (
                    Store(spark, tmp_path / str(moves_allowed)).superseded(timedelta())
                    == []
                )
        table.prepare().delete(delete_keys_df)
        assert content(table) == remaining_rows
        assert spark.read.parquet(table.path).count() == len(remaining_rows)

    assert moves_allowed >= 4
    assert content(table) == remaining_rows
