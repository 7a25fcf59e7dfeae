"""Lenient numeric helpers: invalid values become null instead of failing the job."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.text import unicode_spaces

# Tolerance for floating-point comparisons.
EPSILON = 1e-9

_DECIMAL = unicode_spaces(
    r"\A\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\s*+\z"
)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark propagates NaN through sums and orders it above any threshold."""
    return F.nanvl(number, F.lit(None))


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. A plain cast would also accept '1d' or 'NaN'."""
    number = F.get(F.regexp_extract_all(text, F.lit(_DECIMAL), 1), 0).cast("double")
    return F.when(F.abs(number) <= sys.float_info.max, number)


def whole_number(text: Column, integer_type: str = "bigint") -> Column:
    """Parse a decimal string as an integer, rounding fractional values half to even."""
    double_value = F.regexp_extract(text, _DECIMAL, 1).try_cast("double")
    return F.coalesce(
        text.try_cast(integer_type), F.rint(double_value).try_cast(integer_type)
    )


def format_decimal_sql(number_sql: str) -> str:
    """Build SQL that formats a double as its shortest round-trip decimal string.

    The output has no exponent and at least one decimal place, e.g. '2.0'.
    """
    shortest_sql = f"""get(filter(
        transform(sequence(0, 16), places -> format_string(concat('%.', places, 'e'), abs({number_sql}))),
        text -> try_cast(text AS double) = abs({number_sql})), 0)"""
    parts_sql = f"""transform(array({shortest_sql}), text -> struct(
        replace(substring_index(text, 'e', 1), '.') AS digits,
        try_cast(substring_index(text, 'e', -1) AS int) + 1 AS point))"""
    return f"""transform({parts_sql}, part -> concat(
        IF({number_sql} < 0, '-', ''),
        IF(part.point > 0, rpad(part.digits, part.point, '0'), '0'),
        '.',
        repeat('0', -part.point),
        coalesce(nullif(substring(part.digits, greatest(part.point, 0) + 1), ''), '0')))[0]"""
