"""Text helpers with consistent Unicode handling across Java versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CHARS_PER_TOKEN = 4

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WORD = r"[\p{L}\p{N}_]"
_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"


def unicode_spaces(pattern: str) -> str:
    r"""Make `\s` in a Java regex match all Unicode whitespace, including non-breaking spaces."""
    return pattern.replace(r"\s", _SPACE)


def unicode_words(pattern: str) -> str:
    r"""Make `\s` and `\b` Unicode-aware. The first `\b` in the pattern must mark the start of a word.

    That boundary is evaluated at every position in the text, so it uses a cheaper lookbehind-only check.
    """
    with_word_start = pattern.replace(r"\b", f"(?<!{_WORD})", 1)
    return "(?u)" + unicode_spaces(with_word_start.replace(r"\b", _BOUNDARY))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes plain spaces."""
    return F.regexp_replace(text, unicode_spaces(r"\A\s+|(?<!\s)\s++\z"), "")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(unicode_spaces(r"\A\s*+\z"))


def location_key(location: Column) -> Column:
    """Normalize a city name to its lookup key in the tool data."""
    return F.lower(strip(location))


def title_case(text: Column) -> Column:
    """Capitalize each sequence of letters. Unlike `initcap`, this also applies after hyphens and apostrophes."""
    segments = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = F.transform(
        segments,
        lambda segment: F.concat(
            F.upper(F.substring(segment, 1, 1)), F.lower(F.substr(segment, F.lit(2)))
        ),
    )
    return F.array_join(capitalized, "")


def estimated_tokens(n_chars: Column) -> Column:
    """Estimate the token count from a character count: 0 for null or empty text, otherwise at least 1."""
    return F.when(
        n_chars > 0, F.greatest(F.floor(n_chars / CHARS_PER_TOKEN), F.lit(1))
    ).otherwise(0)
