"""Extract text from a request, represented as an array of chat messages with `role` and `content`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_message_content(messages: Column | str) -> Column:
    """Return the last message's content for any role, or null if none. The history stores this as the request."""
    return F.try_element_at(messages, F.lit(-1))["content"]


def last_user_message(messages: Column | str) -> Column:
    """Return the last user message's content, or '' if none. Judges receive this as the question."""
    return F.coalesce(
        last_message_content(
            F.filter(messages, lambda message: message["role"] == "user")
        ),
        F.lit(""),
    )


def full_text(messages: Column) -> Column:
    """Join all message contents with newlines, giving the text used to count input tokens."""
    return F.array_join(messages["content"], "\n", null_replacement="")
