"""Check that each timeline run was followed by its downstream forecast run within the timeout."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from notecast.functions.dates import seconds_between
from notecast.operators.ordering import min_after, with_running_aggregates

TIMELINE, FORECAST = "timeline", "forecast"
RESPONSE_TIMEOUT = datetime.timedelta(seconds=240)
MESSAGE_COLUMNS = ["message_id", "topic", "published_at"]


def filter_run_messages(triggers: DataFrame) -> DataFrame:
    """Keep the messages on the timeline and forecast topics, including redeliveries."""
    return triggers.filter(col("topic").isin(TIMELINE, FORECAST)).select(
        *MESSAGE_COLUMNS
    )


def response_struct() -> Column:
    """Build a message struct that sorts by publish time, with the message ID as tiebreaker."""
    return struct("published_at", "message_id")


def is_within_timeout(timeout: datetime.timedelta) -> Column:
    """Check that a row's ``answer`` was published from 0 to ``timeout`` after the row itself."""
    if timeout < datetime.timedelta(0):
        raise ValueError("the time limit must not be negative")
    requested_at = col("published_at")
    return col("answer.published_at").between(requested_at, requested_at + timeout)


def match_run_responses(
    triggers: DataFrame, timeout: datetime.timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Deduplicate messages and match each timeline message to the next forecast within ``timeout``.

    The match is returned in ``answer``. This as-of join uses running aggregates, computed in
    parallel over hourly buckets, so it never materialises message pairs.
    """
    is_forecast = col("topic") == FORECAST
    messages = (
        filter_run_messages(triggers).distinct().withColumn("comes_last", is_forecast)
    )
    next_forecast = min_after(when(is_forecast, response_struct()), ties="comes_last")
    with_next_forecast = with_running_aggregates(
        messages, [], "published_at", answer=next_forecast
    )
    response = when(~is_forecast & is_within_timeout(timeout), col("answer"))
    return with_next_forecast.select(*MESSAGE_COLUMNS, response.alias("answer"))


def classify_handoffs(messages: DataFrame) -> DataFrame:
    """Label timeline messages ``answered`` or ``unanswered``, and orphan forecasts ``unprompted``.

    ``messages`` must have an ``answer`` column. Forecasts matched to any message are omitted.
    """
    response_ids = (
        messages.select(col("answer.message_id").alias("message_id"))
        .dropna()
        .distinct()
    )
    status = (
        when(col("topic") == FORECAST, "unprompted")
        .when(isnull("answer"), "unanswered")
        .otherwise("answered")
    )
    return messages.join(response_ids, "message_id", "left_anti").select(
        "message_id",
        "published_at",
        status.alias("status"),
        col("answer.message_id").alias("forecast_id"),
        seconds_between(col("answer.published_at"), col("published_at")).alias(
            "delay_seconds"
        ),
    )
