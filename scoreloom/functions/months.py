"""Look up English month names and parse month ranges in answers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.text import unicode_words

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
# Accepted range separators: four words, a hyphen, an en dash and an em dash.
RANGE_CONNECTORS = ("to", "through", "thru", "until", "-", "–", "—")

_MONTH = "|".join(MONTHS)
# A two-letter lookahead rejects most positions before the regex tries all twelve names.
_MONTH_PREFIX = "".join(
    f"[{''.join(sorted({month[index] for month in MONTHS}))}]" for index in (0, 1)
)
_RANGE = unicode_words(
    rf"(?={_MONTH_PREFIX})\b(?:{_MONTH})\s*(?:{'|'.join(RANGE_CONNECTORS)})\s*(?:{_MONTH})\b"
)


def month_name(number: Column) -> Column:
    """Return the lowercase name for a month number from 1 to 12, otherwise null."""
    return F.get(_repeated_months(), number - 1)


def month_names(numbers: Column) -> Column:
    """Map an array of month numbers to names, preserving order. A null array is treated as empty."""
    return F.array_compact(F.transform(F.coalesce(numbers, F.array()), month_name))


def month_ranges(lowered: Column) -> Column:
    """Expand each month range in lowercase text into an array of month names, wrapping past December."""
    two_years = _repeated_months(years=2)

    def expand_range(range_text: Column) -> Column:
        start = F.array_position(
            two_years, F.regexp_extract(range_text, rf"\A({_MONTH})", 1)
        )
        end = F.array_position(
            two_years, F.regexp_extract(range_text, rf"({_MONTH})\z", 1)
        )
        return F.slice(two_years, start, F.pmod(end - start, len(MONTHS)) + 1)

    return F.transform(F.regexp_extract_all(lowered, F.lit(_RANGE), 0), expand_range)


def _repeated_months(years: int = 1) -> Column:
    return F.expr(f"array{MONTHS * years}")
