"""Maintain a log of timeline runs, one per trigger message."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from notecast.functions.text import decode_message
from notecast.operators.replay import replay_runs
from notecast.schemas import DATE, LONG, STRING, TIMESTAMP, struct
from notecast.sources.files import intermediates, materialize
from notecast.sources.keyed_table import KeyedTable
from notecast.streaming.journal import read_pending_rows

RUN_LOG = struct(
    message_id=LONG,
    published_at=TIMESTAMP,
    message=STRING,
    pages=LONG,
    notes=LONG,
    products=LONG,
    newest_date=DATE,
)


@intermediates()
def refresh_run_log(
    triggers: DataFrame, snapshots: DataFrame, folder: str, topic: str = "timeline"
) -> DataFrame:
    """Log a run for each new stream message on ``topic`` and return the log stored in ``folder``.

    ``snapshots`` is the table of all fetches. Redelivered messages are not reprocessed.
    """
    run_log = KeyedTable(
        triggers.sparkSession, f"{folder}/run_log", RUN_LOG, ("message_id",)
    )
    messages = triggers.filter(col("topic") == topic).select(
        "message_id", "published_at", decode_message(col("payload")).alias("message")
    )
    pending = read_pending_rows(run_log, messages).distinct()
    runs = replay_runs(
        materialize(pending.join(run_log.read(), "message_id", "left_anti")), snapshots
    )
    run_log.merge(runs, lambda df: df)
    return run_log.read()
