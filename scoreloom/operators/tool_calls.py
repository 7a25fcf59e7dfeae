"""Reconstruct the weather and vacation tool replies for each recorded tool call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.dates import utc_date
from scoreloom.functions.months import month_name, month_names
from scoreloom.functions.text import location_key, title_case
from scoreloom.names import VACATION_TOOL, WEATHER_TOOL
from scoreloom.operators import tool_data
from scoreloom.operators.agents import with_config

# Reply templates that match the tools' output exactly.
WEATHER_FOUND = "Weather in %s this month (%s): %s."
WEATHER_MISSING = "No weather data for '%s'. Supported cities: %s."
VACATION_FOUND = "Best months to visit %s: %s. %s Months to avoid: %s. %s"
VACATION_MISSING = "No vacation data for '%s'. Supported cities: %s."


def weather_replies(
    traces: DataFrame, configs: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per weather tool call, with the reply for the month of the request."""
    calls = _extract_tool_calls(
        WEATHER_TOOL, traces, configs, files, "weather_cities"
    ).join(tool_data.weather_table(files), ["data_file", "location", "month"], "left")
    month = F.initcap(month_name(F.col("month")))
    found_reply = F.format_string(
        WEATHER_FOUND, title_case(F.col("argument")), month, "weather"
    )
    return _build_replies(calls, F.isnotnull("weather"), found_reply, WEATHER_MISSING)


def vacation_replies(
    traces: DataFrame, configs: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per vacation tool call, with its reply."""
    formatted_months = {
        column: F.initcap(F.array_join(month_names(F.col(column)), ", "))
        for column in ("best_months", "avoid_months")
    }
    calls = _extract_tool_calls(
        VACATION_TOOL, traces, configs, files, "vacation_cities"
    ).join(
        tool_data.vacation_table(files).withColumns(formatted_months),
        ["data_file", "location"],
        "left",
    )
    found_reply = F.format_string(
        VACATION_FOUND,
        title_case(F.col("argument")),
        "best_months",
        "description",
        "avoid_months",
        "avoid_reason",
    )
    return _build_replies(
        calls, F.isnotnull("description"), found_reply, VACATION_MISSING
    )


def _extract_tool_calls(
    tool: str,
    traces: DataFrame,
    configs: DataFrame,
    files: DataFrame,
    cities_column: str,
) -> DataFrame:
    """Return the distinct calls to one tool, with their lookup key and the tool's supported cities."""
    calls = (
        traces.selectExpr(
            "trace_id",
            "agent_name",
            "request_time",
            "posexplode(spans) AS (position, span)",
        )
        .filter(f"span.span_type = 'TOOL' AND span.name = '{tool}'")
        .select(
            "trace_id",
            "position",
            "agent_name",
            F.month(utc_date("request_time")).alias("month"),
            F.expr("coalesce(span.argument, '') AS argument"),
        )
        .distinct()
        .withColumn("location", location_key(F.col("argument")))
    )
    supported_cities = files.select(
        "data_file", title_case(F.array_join(cities_column, ", ")).alias("supported")
    )
    return with_config(calls, configs, "data_file").join(
        supported_cities, "data_file", "left"
    )


def _build_replies(
    calls: DataFrame, is_found: Column, found_reply: Column, missing_template: str
) -> DataFrame:
    missing_reply = F.format_string(
        missing_template, "argument", F.expr("coalesce(supported, '')")
    )
    return calls.select(
        "trace_id",
        "position",
        is_found.alias("found"),
        F.when(is_found, found_reply).otherwise(missing_reply).alias("reply"),
    )
