"""Parse feedback values into pass/fail verdicts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feedback values that count as a verdict, matched case-insensitively and without trimming.
PASS_WORDS = ("yes", "true", "correct", "1")
FAIL_WORDS = ("no", "false", "incorrect", "0")


def passed(value: Column) -> Column:
    """Return true for a passing value, false for a failing value, and null otherwise."""
    lowered = F.lower(value)
    return F.when(lowered.isin(*PASS_WORDS), True).when(
        lowered.isin(*FAIL_WORDS), False
    )


def pass_fail(value: Column) -> Column:
    """Return the verdict in the format used by the history tables: 'pass', 'fail' or null."""
    lowered = F.lower(value)
    return F.when(lowered.isin(*PASS_WORDS), "pass").when(
        lowered.isin(*FAIL_WORDS), "fail"
    )


def stored_verdict() -> Column:
    """Convert a score row's `pass_fail` to a boolean. Aggregating with `min` yields false if any row failed."""
    return F.expr("CASE pass_fail WHEN 'pass' THEN true WHEN 'fail' THEN false END")
