"""Match timeline runs to their forecast runs as messages arrive.

The two topics are combined with an inner stream-stream join. It has no watermark, so messages match
however late either one arrives. Outer joins and aggregations would need a watermark to emit, so
each message is also merged into the stored table immediately, which keeps its earliest match so far.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor

from notecast.functions.dates import seconds_between
from notecast.operators.handoffs import (
    FORECAST,
    MESSAGE_COLUMNS,
    RESPONSE_TIMEOUT,
    TIMELINE,
    response_struct,
    classify_handoffs,
    is_within_timeout,
    filter_run_messages,
)
from notecast.schemas import LONG, STRING, TIMESTAMP, struct
from notecast.sources.keyed_table import KeyedTable
from notecast.streaming.deduplication import deduplicate_stream
from notecast.streaming.journal import read_pending_rows

HANDOFFS = struct(
    message_id=LONG,
    topic=STRING,
    published_at=TIMESTAMP,
    answer=struct(published_at=TIMESTAMP, message_id=LONG),
)


def join_runs_to_forecasts(
    messages: DataFrame, limit: datetime.timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Join each timeline message in a stream to every forecast that follows within ``limit``.

    The join key is a time bucket slightly longer than ``limit``. A forecast is compared with the
    timeline messages in its own bucket and the previous one, which distributes the join state and
    keeps each lookup small.
    """
    epoch_seconds = seconds_between(
        col("published_at"), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    bucket = floor(epoch_seconds / (limit.total_seconds() + 1))
    timelines, forecasts = (
        deduplicate_stream(messages.filter(col("topic") == topic), "message_id")
        for topic in (TIMELINE, FORECAST)
    )
    requests = timelines.withColumn("slot", bucket)
    responses = forecasts.select(
        explode(array(bucket - 1, bucket)).alias("asked_in"),
        response_struct().alias("answer"),
    )
    pairs = requests.join(
        responses, (col("slot") == col("asked_in")) & is_within_timeout(limit)
    )
    return pairs.select(*HANDOFFS.names)


def _select_earliest_responses(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MESSAGE_COLUMNS).agg(F.min("answer").alias("answer"))


def refresh_handoffs(
    triggers: DataFrame, folder: str, limit: datetime.timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Merge new messages into a table in ``folder`` and return the ``classify_handoffs`` result.

    A late-arriving message corrects the statuses it affects. Each ``limit`` uses a separate table.
    """
    messages = filter_run_messages(triggers)
    updates = join_runs_to_forecasts(messages, limit).unionByName(
        messages, allowMissingColumns=True
    )
    path = f"{folder}/handoffs_within_{limit // datetime.timedelta.resolution}us"
    table = KeyedTable(triggers.sparkSession, path, HANDOFFS, ("message_id",))
    table.merge(read_pending_rows(table, updates), _select_earliest_responses)
    return classify_handoffs(table.read())
