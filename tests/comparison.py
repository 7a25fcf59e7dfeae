"""Order-insensitive row comparison, with a tolerance for floating-point sums."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from scoreloom.plans import sql


def run_sql(query: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB statement over the tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual: pa.Table, plan: str, folder: str | Path) -> None:
    """Assert that the result has the same columns and rows as the plan's SQL equivalent."""
    expected = run_sql(sql.build_statement(plan), folder)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        differences = {
            col: (actual_row[col], expected_row[col])
            for col in expected_row
            if not _values_equal(actual_row[col], expected_row[col])
        }
        assert not differences, f"{differences} in {actual_row}"


def _sort_key(row: dict) -> tuple[str, str]:
    """Build a sort key from the non-float values, using rounded floats only as a tiebreaker."""
    exact_values = [
        str(value)
        for value in row.values()
        if value is not None and not isinstance(value, float)
    ]
    return str(exact_values), str(
        [
            f"{value:.6g}" if isinstance(value, float) else value is None
            for value in row.values()
        ]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
