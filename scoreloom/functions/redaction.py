"""Secret redaction and truncation for stored text."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.text import unicode_words

# Secret patterns, in masking order: workspace token, cloud access key ID, model API key,
# source hosting token, bearer token, and a credential assigned to a sensitive key name.
SECRET_PATTERNS = (
    r"(?i)\bdapi[0-9a-f]{32}\b",
    r"\bAKIA[0-9A-Z]{16}\b",
    r"\bsk-[A-Za-z0-9]{20,}\b",
    r"\bghp_[A-Za-z0-9]{36}\b",
    r"(?i)\bBearer\s+[A-Za-z0-9\-_.=]{20,}\b",
    r"""(?i)\b(?:api[_-]?key|secret|password|token)\s*[:=]\s*['"]?[A-Za-z0-9\-_.=]{8,}['"]?""",
)
MASK = "[REDACTED]"
MAX_STORED_CHARS = 4000
TRUNCATION_MARK = "... [truncated]"

# Cheap prefilter that lets nearly all texts skip the regexes: every match, once lowercased, contains one of
# these substrings. The last two are letters that match 's' and 'i' case-insensitively.
_SECRET_KEYWORDS = (
    "dapi",
    "akia",
    "sk-",
    "ghp_",
    "bearer",
    "key",
    "secret",
    "password",
    "token",
    "ſ",
    "ı",
)


def mask_secrets(text: Column) -> Column:
    """Replace every detected secret in the text with `MASK`."""
    masked = text
    for pattern in SECRET_PATTERNS:
        masked = F.regexp_replace(masked, unicode_words(pattern), MASK)
    return F.when(_may_contain_secret(text), masked).otherwise(text)


def count_secrets(text: Column) -> Column:
    """Return an array of match counts in `SECRET_PATTERNS` order. May be null if nothing matches."""
    counts = [
        F.regexp_count(text, F.lit(unicode_words(pattern)))
        for pattern in SECRET_PATTERNS
    ]
    return F.when(_may_contain_secret(text), F.array(*counts))


def is_too_long(text: Column) -> Column:
    """Check whether `shorten` would truncate the text."""
    return F.coalesce(F.length(text) > MAX_STORED_CHARS, F.lit(False))


def shorten(text: Column) -> Column:
    """Truncate text for storage. Mask secrets first, since a truncated secret may no longer be detected."""
    truncated = F.concat(F.substring(text, 1, MAX_STORED_CHARS), F.lit(TRUNCATION_MARK))
    return F.when(is_too_long(text), truncated).otherwise(text)


def _may_contain_secret(text: Column) -> Column:
    lowered = F.lower(text)
    return functools.reduce(
        operator.or_, (lowered.contains(keyword) for keyword in _SECRET_KEYWORDS)
    )
