"""DuckDB SQL implementations of the plans, used to verify their results independently.

Each file contains one SELECT over views named after the tables. An optional first line, `-- uses: a, b`, declares
dependencies on other files, which it queries as tables. Files starting with an underscore are helper CTEs, not plans.
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the plans that have a SQL implementation."""
    filenames = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and name[0] != "_"
    )


def build_statement(name: str) -> str:
    """Build the full SQL statement for a plan, including its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})"
        for cte_name, query in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    query = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    ctes: dict[str, str] = {}
    if query.startswith(_USES_DIRECTIVE):
        for dependency in (
            query.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
        ):
            ctes |= _resolve_ctes(dependency.strip())
    return ctes | {name: query}
