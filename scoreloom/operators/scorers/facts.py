"""Grounding scorers that check whether an answer contains facts only the correct tools could have supplied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.months import month_ranges
from scoreloom.names import NO_TOOL_NEEDED, UNSUPPORTED_LOCATION
from scoreloom.operators.feedback import feedback_entry
from scoreloom.operators.steps import Steps, with_steps

# Minimum fraction of expected facts required in match mode 'all'.
FULL_COVERAGE = 0.99
# Phrases that indicate fabricated weather or season data in an answer about an unsupported city.
FABRICATION_MARKERS = ("avg ", "best months")

_N_MATCHED = "(n_expected - size(missed))"


def extract_month_ranges(decoded: DataFrame) -> DataFrame:
    """Return the range count and covered months for each distinct trace that mentions month ranges."""
    # Drop rows with explode, because a row filter would be pushed down and parse the payload a second time.
    non_empty_ranges = F.filter(
        F.array(month_ranges(F.lower("scored_text"))), lambda ranges: F.size(ranges) > 0
    )
    return (
        decoded.select("trace_id", F.explode(non_empty_ranges).alias("ranges"))
        .selectExpr("trace_id", "size(ranges) AS n_ranges", "flatten(ranges) AS months")
        .distinct()
    )


def with_coverage(answers: DataFrame) -> DataFrame:
    """Add the fact coverage columns `expected`, `missed`, `n_expected`, `n_matched` and `ratio`.

    Key facts are preferred because agents paraphrase. Matching ignores case, spaces and degree signs, so
    '31 °C' matches '31c'. A month also matches if it falls within a range mentioned in the answer.
    """
    return with_steps(answers, _coverage_steps())


def with_verdict(answers: DataFrame) -> DataFrame:
    """Add the `with_coverage` columns, the applicable `fact_rule`, `fact_verdict` and `fact_rationale`."""
    return with_steps(answers, steps())


def steps() -> Steps:
    """Return the projection steps for `with_verdict`."""
    preprocessing, matching, counts = _coverage_steps()
    rule, verdict, rationale = _verdict_steps()
    return [preprocessing, matching | rule, counts | verdict, rationale]


def feedback() -> list[Column]:
    """Build feedback entries from the `with_verdict` columns."""
    return [
        feedback_entry("tool_fact_coverage", "fact_verdict", "fact_rationale"),
        feedback_entry(
            "tool_fact_coverage_ratio",
            "ratio",
            "concat('Found ', n_matched, ' of ', n_expected, ' facts.')",
        ),
    ]


def _coverage_steps() -> Steps:
    lower_text = F.lower("scored_text")
    expanded_text = F.concat(
        lower_text, F.array_join(F.flatten(month_ranges(lower_text)), "")
    )
    search_text = F.col("_searched")
    # The null check outside the lambda stops Spark from inlining the text normalisation and repeating it per fact.
    missed = F.when(
        search_text.isNotNull(),
        F.filter(
            "expected",
            lambda fact: ~search_text.contains(_strip_spaces_and_degrees(fact)),
        ),
    )
    expected = F.expr(
        "IF(size(expected_key_facts) > 0, expected_key_facts, expected_facts)"
    )
    ratio = F.expr(f"IF(n_expected = 0, 1D, bround({_N_MATCHED} / n_expected, 3))")
    return [
        {"_searched": _strip_spaces_and_degrees(expanded_text), "expected": expected},
        {"missed": missed, "n_expected": F.size("expected")},
        {"n_matched": F.expr(_N_MATCHED), "ratio": ratio},
    ]


def _verdict_steps() -> Steps:
    rule = F.expr(f"""CASE
            WHEN spec.expected_behavior IN ('{NO_TOOL_NEEDED}', '{UNSUPPORTED_LOCATION}') THEN spec.expected_behavior
            WHEN size(expected) = 0 THEN 'no_facts'
            WHEN coalesce(spec.tool_match_mode, 'all') = 'all' THEN 'all'
            ELSE 'any'
        END""")
    has_fabrication_marker = " OR ".join(
        f"contains(_lowered, '{marker}')" for marker in FABRICATION_MARKERS
    )
    verdict = F.expr(f"""IF(CASE fact_rule
            WHEN '{UNSUPPORTED_LOCATION}'
                THEN exists(array_except(weather_cities, requested), city -> contains(_lowered, city))
                AND NOT (({has_fabrication_marker}) AND exists(requested, city -> contains(_lowered, city)))
            WHEN 'all' THEN {_N_MATCHED} / n_expected >= {FULL_COVERAGE}D
            WHEN 'any' THEN {_N_MATCHED} > 0
            ELSE true
        END, 'yes', 'no')""")
    rationale = F.expr(f"""CASE fact_rule
            WHEN '{NO_TOOL_NEEDED}' THEN 'The question needs no tool, so there is nothing to ground.'
            WHEN 'no_facts' THEN 'The example expects no facts.'
            WHEN '{UNSUPPORTED_LOCATION}' THEN IF(fact_verdict = 'yes',
                'Points to a supported city and states no data for the requested one.',
                'Names no supported city, or states data for a city that has none.')
            ELSE concat('Found ', n_matched, ' of ', n_expected, ' facts; needs ', fact_rule, '.')
        END""")
    lower_text = F.expr(
        f"IF(spec.expected_behavior = '{UNSUPPORTED_LOCATION}', lower(scored_text), NULL)"
    )
    return [
        {"fact_rule": rule, "_lowered": lower_text},
        {"fact_verdict": verdict},
        {"fact_rationale": rationale},
    ]


def _strip_spaces_and_degrees(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("°")), F.lit(" "))
