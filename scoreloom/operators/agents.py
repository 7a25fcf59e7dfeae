"""Agent configs and the registry rows derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.skew import GroupOrdering, top_n_per_group, lookup


def get_latest_configs(configs: DataFrame) -> DataFrame:
    """Deduplicate configs by agent, keeping the last entry."""
    return top_n_per_group(configs, ["agent_name"], [F.desc("entry_no")])


def with_config(
    df: DataFrame, configs: DataFrame, *config_columns: str, agent: str = "agent_name"
) -> DataFrame:
    """Add `config_columns` using the column `agent` as the join key; null for agents without a config."""
    selected_configs = get_latest_configs(configs).selectExpr(
        f"agent_name AS {agent}", *config_columns
    )
    return lookup(df, selected_configs, [agent])


def build_registry_rows(configs: DataFrame, owner: str, now: datetime) -> DataFrame:
    """Build one registry row per configured agent."""
    return get_latest_configs(configs).select(
        "agent_name",
        "endpoint_name",
        F.expr("nullif(endpoint_url, '') AS endpoint_url"),
        F.expr("coalesce(tools, array()) AS tools"),
        F.expr("coalesce(supported_locations, array()) AS supported_locations"),
        F.lit(owner).alias("owner"),
        F.lit(now).alias("registered_at"),
        F.lit(now).alias("updated_at"),
    )


def registry_listing(registry: DataFrame) -> DataFrame:
    """Add `position`, a row number ordered by agent name, to the registry."""
    return GroupOrdering([], ["agent_name"]).numbered(registry)
