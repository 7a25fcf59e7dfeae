"""Parse the weather and vacation tools' JSON data files into lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import json_values
from scoreloom.functions.json_values import at

WEATHER_SCHEMA = "map<string, map<string, string>>"
VACATION_SCHEMA = (
    "map<string, struct<best_months: array<int>, description: string, "
    "avoid_months: array<int>, avoid_reason: string>>"
)


def parse_files(tool_data: DataFrame) -> DataFrame:
    """Return one row per file with a `readable` flag, the weather and vacation maps, and their cities in file order."""
    vacation = F.expr(
        f"""transform_values({at("vacation_data", VACATION_SCHEMA)}, (city, advice) -> struct(
            coalesce(advice.best_months, array()) AS best_months,
            coalesce(advice.description, '') AS description,
            coalesce(advice.avoid_months, array()) AS avoid_months,
            coalesce(advice.avoid_reason, '') AS avoid_reason))"""
    )
    return json_values.with_parsed_json(tool_data, "content").select(
        "data_file",
        json_values.is_object("content").alias("readable"),
        F.expr(at("weather_data", WEATHER_SCHEMA)).alias("weather"),
        vacation.alias("vacation"),
        _extract_cities("weather_data").alias("weather_cities"),
        _extract_cities("vacation_data").alias("vacation_cities"),
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the names of files that are not JSON objects. Agents that use them have no supported cities."""
    return files.filter("NOT readable").select("data_file")


def weather_table(files: DataFrame) -> DataFrame:
    """Return the weather description for each file, location and month."""
    return (
        files.selectExpr("data_file", "explode_outer(weather) AS (location, by_month)")
        .withColumn("month", explode_months())
        .selectExpr(
            "data_file",
            "location",
            "month",
            "by_month[CAST(month AS string)] AS weather",
        )
        .filter("weather IS NOT NULL")
    )


def vacation_table(files: DataFrame) -> DataFrame:
    """Return the best months and months to avoid, with reasons, for each file and location."""
    return (
        files.selectExpr("data_file", "explode_outer(vacation) AS (location, advice)")
        .filter("location IS NOT NULL")
        .select("data_file", "location", "advice.*")
    )


def travel_calendar(files: DataFrame) -> DataFrame:
    """Combine weather and vacation data into twelve monthly rows for each city in either section."""
    return (
        files.withColumn(
            "location", F.explode(F.array_union("weather_cities", "vacation_cities"))
        )
        .selectExpr(
            "data_file",
            "location",
            "weather[location] AS by_month",
            "vacation[location] AS advice",
        )
        .withColumn("month", explode_months())
        .selectExpr(
            "data_file",
            "location",
            "month",
            "by_month[CAST(month AS string)] AS weather",
            "array_contains(array_compact(advice.best_months), month) AS is_best",
            "array_contains(array_compact(advice.avoid_months), month) AS is_avoid",
            "advice.description",
            "advice.avoid_reason",
        )
    )


def explode_months() -> Column:
    """Return an expression that generates one row per month number, 1 to 12."""
    return F.expr("explode(sequence(1, 12))")


def _extract_cities(section: str) -> Column:
    """Extract a section's keys in file order, reading the raw JSON because VARIANT sorts them."""
    keys = f"array_distinct(json_object_keys(get_json_object(content, '$.{section}')))"
    return F.expr(
        f"coalesce(IF({at(section, 'map<string, variant>')} IS NULL, NULL, {keys}), array())"
    )
