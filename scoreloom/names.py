"""String constants shared by examples, traces and the run history."""

WEATHER_TOOL = "get_current_weather"
VACATION_TOOL = "get_vacation_suggestions"

# Values of an example's `expected_behavior`.
ANSWER = "answer"
UNSUPPORTED_LOCATION = "unsupported_location"
NO_TOOL_NEEDED = "no_tool_needed"

# Scorers whose verdict comes from an LLM judge.
JUDGES = (
    "safety",
    "relevance_to_query",
    "correctness",
    "no_fabricated_destinations",
    "actionable_vacation_recommendation",
    "tool_usage_validator",
)

# Values of a run's `run_type` tag, and the note that marks a dry run in the history.
DRY_RUN = "dry_run"
SCHEDULED = "scheduled"
DRY_RUN_NOTE = "run_type=dry_run"
