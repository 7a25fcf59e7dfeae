"""Provision the registry and history tables, and sync the registry with the agent configs."""

import functools
import re
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.agents import registry_listing, build_registry_rows
from scoreloom.operators.gates import DEFAULT_GATES, QualityGates
from scoreloom.schemas import AGENT_REGISTRY, GATE_LIMITS, HISTORY, TABLES
from scoreloom.session import run_concurrently
from scoreloom.sources.tables import Store, Table

PROVISIONED_TABLES = (AGENT_REGISTRY, *HISTORY)


def create_tables(store: Store) -> None:
    """Create the registry and the three history tables if they do not exist. Existing rows are preserved."""
    for spec in PROVISIONED_TABLES:
        store.table(spec).prepare()


def register_tables(store: Store, namespace: str) -> None:
    """Register the registry and history tables in the catalog as `namespace.table`. Idempotent; copies no data.

    Jobs refresh the catalog entry whenever they modify a table, provided their session uses the same catalog.
    """
    if not re.fullmatch(r"\w+(\.\w+)?", namespace, re.ASCII):
        raise ValueError(f"Not a plain namespace: {namespace!r}")
    store.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for spec in PROVISIONED_TABLES:
        store.table(spec).register(namespace)


def store_gates(store: Store, gates: QualityGates) -> None:
    """Save the store's default quality gate thresholds, used by commands that do not specify their own."""
    gates_df = store.spark.range(1).select(
        *(F.lit(threshold).alias(name) for name, threshold in asdict(gates).items())
    )
    store.table(GATE_LIMITS).prepare().overwrite(gates_df)


def stored_gates(store: Store) -> QualityGates:
    """Load the store's quality gate thresholds, falling back to `DEFAULT_GATES`."""
    table = store.table(GATE_LIMITS)
    thresholds = table.read().first() if table.exists() else None
    return QualityGates(**thresholds.asDict()) if thresholds else DEFAULT_GATES


def import_tables(store: Store, source: Store) -> None:
    """Copy the standard tables from `source`, each atomically. Non-empty target tables are skipped."""

    def copy_table(name: str) -> None:
        table = store.table(name).prepare()
        if table.read().isEmpty():
            table.overwrite(source.read(name))

    run_concurrently(
        store.spark,
        *(
            functools.partial(copy_table, name)
            for name in TABLES
            if source.table(name).exists()
        ),
    )


def describe_tables(store: Store) -> DataFrame:
    """Return one row per column in the stored schemas of the provisioned tables, with row and null counts."""
    return functools.reduce(
        DataFrame.unionByName,
        (_describe(store.table(spec)) for spec in PROVISIONED_TABLES),
    )


def upsert_registry(
    store: Store, configs: DataFrame, owner: str, now: datetime
) -> DataFrame:
    """Upsert every configured agent into the registry and return the registry sorted by agent name."""
    registry = store.table(AGENT_REGISTRY).prepare()
    updates = build_registry_rows(configs, owner, now)
    registry.overwrite(
        registry.read().join(updates, "agent_name", "left_anti").unionByName(updates)
    )
    return registry_listing(registry.read())


def _describe(table: Table) -> DataFrame:
    stored_spec = table.stored_spec()
    columns = [
        F.expr(f"""struct(
                '{stored_spec.name}' AS table_name,
                '{field.name}' AS column_name,
                {position} AS position,
                '{field.dataType.simpleString()}' AS data_type,
                {not field.nullable} AS required,
                {field.name == stored_spec.partition} AS is_partition,
                count(*) AS n_rows,
                count(*) - count({field.name}) AS n_null)""")
        for position, field in enumerate(stored_spec.schema, start=1)
    ]
    return (
        table.read()
        .agg(F.array(*columns).alias("columns"))
        .selectExpr("inline(columns)")
    )
