"""Redaction of recorded text and reporting on unredacted secrets in the trace store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import redaction


def redact(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Mask secrets in a column and truncate long values. If set, `flag` names a new column marking truncated rows."""
    text = F.col(column)
    masked = df.withColumn(column, redaction.mask_secrets(text))
    if flag:
        masked = masked.withColumn(flag, redaction.is_too_long(text))
    return masked.withColumn(column, redaction.shorten(text))


def secret_exposure(decoded: DataFrame, registry: DataFrame) -> DataFrame:
    """Return match counts and first/last seen times per agent and secret pattern. No answer text is included."""
    matches = (
        decoded.withColumn("counts", redaction.count_secrets(F.col("answer")))
        .selectExpr(
            "trace_id",
            "agent_name",
            "request_time",
            "posexplode_outer(counts) AS (index, matches)",
        )
        .filter("matches > 0")
        .distinct()
    )
    return (
        matches.groupBy("agent_name", F.expr("index + 1 AS pattern_no"))
        .agg(
            F.expr("count(*) AS n_traces"),
            F.expr("sum(matches) AS n_matches"),
            F.expr("min(request_time) AS first_seen"),
            F.expr("max(request_time) AS last_seen"),
        )
        .join(registry.select("agent_name", "owner"), "agent_name", "left")
        .select(
            "agent_name",
            "pattern_no",
            "owner",
            "n_traces",
            "n_matches",
            "first_seen",
            "last_seen",
        )
    )
