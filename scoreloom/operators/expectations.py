"""Ground truth for examples, derived from their spec, their agent's tool data and a date.

Weather varies by month, so facts stored with an example go stale and are always recomputed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.months import month_name, month_names
from scoreloom.functions.text import strip
from scoreloom.names import ANSWER, UNSUPPORTED_LOCATION, VACATION_TOOL, WEATHER_TOOL
from scoreloom.operators.agents import with_config
from scoreloom.operators.tool_data import explode_months

EXPECTATION_COLUMNS = ("expected_facts", "expected_keywords", "expected_key_facts")

# Words to ignore when extracting conditions from a weather description.
STOP_WORDS = ("and", "with", "occasional", "very", "extremely")


def with_expectations(
    df: DataFrame,
    configs: DataFrame,
    tool_data: DataFrame,
    as_of: date | Column,
    agent: str = "agent_name",
) -> DataFrame:
    """Add the `EXPECTATION_COLUMNS` to rows with a `spec` and an agent name in the column `agent`.

    `expected_facts` are the sentences that the expected tools would return. `expected_key_facts` are the
    fragments that are robust to paraphrasing: temperature, condition words and best months. Also
    adds `requested`, the spec's lowercased locations, and the tool data's `weather_cities`.

    Facts are joined on data file and month as two maps, and locations are looked up with higher-order
    functions to avoid an explode and re-aggregation.
    """
    with_facts = (
        with_config(df, configs, "data_file", agent=agent)
        .withColumns(
            {
                "month": F.month(F.lit(as_of)),
                "requested": F.expr(
                    "transform(array_compact(coalesce(spec.locations, array())), l -> lower(l))"
                ),
                "_behavior": F.expr(f"coalesce(spec.expected_behavior, '{ANSWER}')"),
            }
        )
        .join(_facts_by_month(tool_data), ["data_file", "month"], "left")
        .withColumn("_keys", F.transform("requested", strip))
    )
    location_facts = F.expr(
        f"""IF(_behavior = '{ANSWER}', zip_with(requested, _keys, (name, key) -> struct(
            name AS name,
            IF(array_contains(spec.expected_tools, '{WEATHER_TOOL}'), _weather[key], NULL) AS weather,
            IF(array_contains(spec.expected_tools, '{VACATION_TOOL}'), _vacation[key], NULL) AS vacation
        )), array())"""
    )
    facts = F.expr("""array_compact(flatten(transform(_stops, stop -> array(
            concat('weather in ', stop.name, ' this month (', _month_name, '): ', stop.weather.text),
            stop.weather.text,
            concat('best months to visit ', stop.name, ': ', array_join(stop.vacation.best_months, ', ')),
            stop.vacation.warning,
            stop.vacation.description))))""")
    key_facts = F.expr(
        """flatten(transform(_stops, stop -> concat(
            coalesce(stop.weather.key_facts, array()), coalesce(stop.vacation.best_months, array()))))"""
    )
    keywords = F.expr(f"""CASE _behavior
            WHEN '{ANSWER}' THEN requested
            WHEN '{UNSUPPORTED_LOCATION}' THEN concat(requested, weather_cities)
            ELSE array()
        END""")
    return (
        with_facts.withColumns(
            {
                "_stops": location_facts,
                "weather_cities": F.expr("coalesce(weather_cities, array())"),
            }
        )
        .withColumns(dict(zip(EXPECTATION_COLUMNS, (facts, keywords, key_facts))))
        .drop(
            "data_file",
            "month",
            "_month_name",
            "_behavior",
            "_keys",
            "_stops",
            "_weather",
            "_vacation",
        )
    )


def with_run_expectations(
    paired_answers: DataFrame, configs: DataFrame, tool_data: DataFrame
) -> DataFrame:
    """Add expectations as of the run date to answers paired with their examples."""
    return with_expectations(
        paired_answers, configs, tool_data, F.col("run_date"), agent="example_agent"
    )


def _facts_by_month(tool_data: DataFrame) -> DataFrame:
    """Precompute city-level facts per data file and month, to avoid recomputing them for every example."""
    weather = F.expr(rf"""transform_values(
            transform_values(weather, (city, by_month) -> lower(by_month[CAST(month AS string)])),
            (city, text) -> struct(text AS text, concat(
                regexp_extract_all(text, r'(?s)\A[^(]*\(.*?(\d+c)', 1),
                filter(
                    regexp_extract_all(substring_index(text, '(', 1), '[a-z]+', 0),
                    word -> word NOT IN {STOP_WORDS})
            ) AS key_facts))""")

    def build_vacation_facts(_: Column, advice: Column) -> Column:
        avoid_months = F.array_join(month_names(advice["avoid_months"]), ", ")
        return F.struct(
            month_names(advice["best_months"]).alias("best_months"),
            F.lower(
                F.format_string("avoid: %s. %s", avoid_months, advice["avoid_reason"])
            ).alias("warning"),
            F.lower(advice["description"]).alias("description"),
        )

    return (
        tool_data.withColumn(
            "_vacation", F.transform_values("vacation", build_vacation_facts)
        )
        .withColumn("month", explode_months())
        .select(
            "data_file",
            "month",
            "weather_cities",
            "_vacation",
            weather.alias("_weather"),
            month_name(F.col("month")).alias("_month_name"),
        )
    )
