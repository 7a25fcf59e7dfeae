"""Parse the tags of tracked runs and filter runs by tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.names import DRY_RUN, SCHEDULED


def with_tags(runs: DataFrame) -> DataFrame:
    """Add a `tags` map: `run_type` from the dry-run flag, then the KEY=VALUE arguments. Later values take precedence."""
    tags = F.expr(
        f"""aggregate(
            filter(coalesce(tag_args, array()), arg -> contains(arg, '=')),
            map('run_type', IF(dry_run, '{DRY_RUN}', '{SCHEDULED}')),
            (so_far, arg) -> map_concat(
                map_filter(so_far, (key, value) -> key != substring_index(arg, '=', 1)),
                map(substring_index(arg, '=', 1), substr(arg, instr(arg, '=') + 1))))"""
    )
    return runs.withColumn("tags", tags)


def explode_tags(runs: DataFrame) -> DataFrame:
    """Return one row per run and tag."""
    return with_tags(runs).selectExpr(
        "run_id",
        "explode_outer(tags) AS (tag_key, tag_value)",
        f"tags.run_type = '{DRY_RUN}' AS is_dry_run",
    )


def filter_runs_by_tag(runs: DataFrame, key: str, value: str) -> DataFrame:
    """Return the runs whose tag `key` equals `value`, including their full `tags` map."""
    return with_tags(runs).filter(F.col("tags")[key] == value)
