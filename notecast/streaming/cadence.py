"""Incrementally compute release days and gaps from a stream of notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from notecast import schemas
from notecast.operators.cadence import filter_dated_notes, with_release_gaps
from notecast.sources.keyed_table import KeyedTable
from notecast.streaming.journal import read_pending_rows


def _reaggregate_cadence(rows: DataFrame) -> DataFrame:
    return with_release_gaps(
        rows.groupBy("date", "product").agg(F.sum("releases").alias("releases"))
    )


def refresh_cadence(notes: DataFrame, folder: str) -> DataFrame:
    """Merge new notes into the cadence table in ``folder`` and return the table.

    Gaps are recomputed from the stored days, so a late-arriving note splits the gap it falls into.
    """
    table = KeyedTable(
        notes.sparkSession, f"{folder}/cadence", schemas.CADENCE, ("product",)
    )
    pending = read_pending_rows(
        table, filter_dated_notes(notes).select("date", "product")
    )
    table.merge(pending.withColumn("releases", lit(1)), _reaggregate_cadence)
    return table.read()
