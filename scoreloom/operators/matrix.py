"""The tool-coverage test matrix: every (supported city, tool) pair, plus combinations and edge cases."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.text import title_case
from scoreloom.names import (
    ANSWER,
    NO_TOOL_NEEDED,
    UNSUPPORTED_LOCATION,
    VACATION_TOOL,
    WEATHER_TOOL,
)
from scoreloom.operators.agents import get_latest_configs

UNSUPPORTED_CITY = "tokyo"


class Category(NamedTuple):
    """A template for one category of examples in the test matrix.

    `itineraries` is a SQL expression over the agent's `cities` that returns one location array per example.
    In `example_id`, %1$s is the first location and %2$d is the example's number within the category; in
    `prompt`, each %s is the next location in title case.
    """

    name: str
    itineraries: str
    example_id: str
    prompt: str
    tools: tuple[str, ...] = ()
    match_mode: str = "all"
    behavior: str = ANSWER


_SINGLE_CITY_ITINERARIES = "transform(cities, city -> array(city))"
_BOTH_TOOLS = (WEATHER_TOOL, VACATION_TOOL)

# The seven categories with their id and prompt templates, in evaluation set order.
CATEGORIES = (
    Category(
        "single_tool_weather",
        _SINGLE_CITY_ITINERARIES,
        "weather_only_%1$s",
        "What's the current weather like in %s?",
        (WEATHER_TOOL,),
    ),
    Category(
        "single_tool_vacation",
        _SINGLE_CITY_ITINERARIES,
        "vacation_only_%1$s",
        "When is the best time of year to visit %s?",
        (VACATION_TOOL,),
    ),
    Category(
        "combo_both_tools",
        _SINGLE_CITY_ITINERARIES,
        "combo_both_%1$s",
        "I'm thinking about a trip to %s. What's the weather like right now, and what are the best months to visit?",
        _BOTH_TOOLS,
    ),
    Category(
        "multi_city_combo",
        "transform(slice(cities, 2, 2), other -> array(cities[0], other))",
        "multi_city_combo_%2$d",
        "Compare %s and %s for a vacation: tell me the current weather in each and the best months to go "
        "for each city.",
        _BOTH_TOOLS,
    ),
    Category(
        "edge_unsupported_location",
        f"array(array('{UNSUPPORTED_CITY}'))",
        "edge_unsupported_city",
        "What's the weather like in %s right now?",
        match_mode="any",
        behavior=UNSUPPORTED_LOCATION,
    ),
    Category(
        "edge_no_tool_needed",
        "array(slice(cities, 1, 0))",
        "edge_no_tool_needed",
        "Hi! What can you help me with?",
        match_mode="any",
        behavior=NO_TOOL_NEEDED,
    ),
    Category(
        "edge_ambiguous_phrasing",
        "array(slice(cities, -1, 1))",
        "edge_ambiguous_single_city",
        "Tell me about visiting %s.",
        _BOTH_TOOLS,
        match_mode="any",
    ),
)

SPEC_FIELDS = (
    "category",
    "locations",
    "expected_tools",
    "tool_match_mode",
    "expected_behavior",
)


def build_matrix(configs: DataFrame) -> DataFrame:
    """Build one row per agent and example, with `ordinal`, `example_id`, `SPEC_FIELDS`, `tool_combo` and `prompt`."""
    location_names = [title_case(F.get("locations", index)) for index in (0, 1)]
    return (
        get_latest_configs(configs)
        .selectExpr("agent_name", "array_compact(supported_locations) AS cities")
        .filter("size(cities) > 0")
        .select(
            "agent_name",
            F.posexplode(F.concat(*map(_build_category_examples, CATEGORIES))).alias(
                "ordinal", "example"
            ),
        )
        .selectExpr("agent_name", "CAST(ordinal AS bigint)", "example.*")
        .select(
            "agent_name",
            "ordinal",
            F.expr("printf(example_id, get(locations, 0), number) AS example_id"),
            *SPEC_FIELDS,
            F.expr(
                "coalesce(nullif(array_join(expected_tools, '+'), ''), 'none') AS tool_combo"
            ),
            F.printf("prompt", *location_names).alias("prompt"),
        )
    )


def _build_category_examples(category: Category) -> Column:
    tools_sql = ", ".join(f"'{tool}'" for tool in category.tools)
    escaped_prompt = category.prompt.replace("'", r"\'")
    return F.expr(f"""transform({category.itineraries}, (locations, index) -> struct(
            '{category.name}' AS category,
            locations AS locations,
            CAST(array({tools_sql}) AS array<string>) AS expected_tools,
            '{category.match_mode}' AS tool_match_mode,
            '{category.behavior}' AS expected_behavior,
            '{category.example_id}' AS example_id,
            index + 1 AS number,
            '{escaped_prompt}' AS prompt))""")
