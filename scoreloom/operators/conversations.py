"""Aggregation of logged conversations into evaluation requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.text import estimated_tokens


def conversation_requests(turns: DataFrame) -> DataFrame:
    """Return each conversation's last user message (for judges), last message (for storage) and input token estimate.

    Only max, sum and count aggregates are needed, so long conversations are never collected into one row.
    """
    return (
        turns.distinct()
        .groupBy("conv_id")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr(
                "max(struct(turn, text)) FILTER (WHERE role = 'user') AS last_of_user"
            ),
            F.expr("max(struct(turn, role, text)) AS last_of_all"),
            F.expr("coalesce(sum(length(text)), 0) + count(*) - 1 AS n_chars"),
        )
        .select(
            "conv_id",
            "n_messages",
            F.expr("coalesce(last_of_user.text, '') AS last_user_message"),
            F.expr("last_of_all.text AS last_message"),
            estimated_tokens(F.col("n_chars")).alias("input_tokens"),
        )
    )
