"""Retry policy for endpoint calls, shared by the live client and call log analysis."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retryable HTTP status codes, and response body substrings that identify a 400 as a rate limit error.
RETRYABLE_STATUSES = (429, 502, 503, 504)
RATE_LIMIT_MARKERS = ("REQUEST_LIMIT_EXCEEDED", "Error code: 429")
MAX_RETRIES = 6
MAX_BACKOFF_S = 30


def should_retry(status: int | None, body: str | None) -> bool:
    """Check whether a response is retryable based on its status and body."""
    if status == 400:
        return any(marker in (body or "") for marker in RATE_LIMIT_MARKERS)
    return status in RETRYABLE_STATUSES


def is_retryable() -> Column:
    """Column equivalent of `should_retry` for a logged call's `status` and `body`. Never null."""
    rate_limited_sql = " OR ".join(
        f"contains(body, '{marker}')" for marker in RATE_LIMIT_MARKERS
    )
    return F.expr(
        f"(status IN {RETRYABLE_STATUSES} OR status = 400 AND ({rate_limited_sql})) IS TRUE"
    )


def is_final_attempt() -> Column:
    """Check whether a logged call is non-retryable or has exhausted its retries."""
    return ~is_retryable() | (F.col("attempt") >= MAX_RETRIES)


def backoff_seconds() -> Column:
    """Return the capped exponential backoff after a logged call's `attempt`, excluding jitter."""
    return F.expr(f"CAST(least(pow(2, attempt), {MAX_BACKOFF_S}) AS bigint)")


def is_rate_limit(error: Exception) -> bool:
    """Check whether an exception raised by a model's client library is retryable."""
    return should_retry(getattr(error, "status_code", 400), str(error))
