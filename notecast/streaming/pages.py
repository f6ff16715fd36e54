"""Incrementally update tables from a stream of page snapshots.

Each function runs one refresh: it ingests new data since the last call with the same ``folder``,
which holds its tables, journal and checkpoint, and returns the cumulative result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    octet_length,
    when,
    zeroifnull,
)

from notecast import schemas
from notecast.functions.dates import hour_start
from notecast.functions.text import fingerprint
from notecast.operators.extraction import extract_outline_notes, parse_page_outlines
from notecast.operators.snapshots import (
    PAGE_KEYS,
    select_fetches_by_id,
    digest,
    get_latest_snapshot_ids,
    filter_successful_fetches,
)
from notecast.schemas import LONG, STRING, TIMESTAMP, struct
from notecast.session import small_arrow_batches
from notecast.sources.files import intermediates, materialize
from notecast.sources.keyed_table import KeyedTable
from notecast.sources.page_notes import page_notes_table
from notecast.streaming.deduplication import deduplicate_stream
from notecast.streaming.journal import read_pending_rows, write_available_now

FETCH = struct(product=STRING, url=STRING, snapshot_id=LONG, fetched_at=TIMESTAMP)
LATEST_PAGES = struct(FETCH, html=STRING)
# ``since`` is the notes table version at which the page's digest last changed.
PAGE_VERSIONS = struct(FETCH, digest=STRING, since=LONG)
FETCH_WINDOWS = struct(
    window_start=TIMESTAMP, fetches=LONG, failures=LONG, late=LONG, n_bytes=LONG
)


@intermediates()
def refresh_latest_pages(snapshots: DataFrame, folder: str) -> DataFrame:
    """Upsert each page's latest successful snapshot. A failed or older fetch never replaces it."""
    table = KeyedTable(
        snapshots.sparkSession, f"{folder}/pages", LATEST_PAGES, PAGE_KEYS
    )
    pending = read_pending_rows(table, filter_successful_fetches(snapshots))
    stored = table.read(near=pending)
    upsert_ids = get_latest_snapshot_ids(stored.unionByName(pending)).join(
        stored, "snapshot_id", "left_anti"
    )
    upsert_ids = materialize(upsert_ids)
    table.upsert(
        select_fetches_by_id(pending, upsert_ids),
        pending.join(upsert_ids, "snapshot_id", "semi"),
    )
    return table.read()


def _merge_page_versions(fetches: DataFrame, version: int) -> DataFrame:
    """Merge stored ``PAGE_VERSIONS`` rows with new fetches, which have a null ``since``."""
    pages = fetches.groupBy(*PAGE_KEYS).agg(
        F.max(F.struct("fetched_at", "snapshot_id", "digest")).alias("newest"),
        F.max(when(isnotnull("since"), F.struct("since", "digest"))).alias("stored"),
    )
    since = when(col("newest.digest") == col("stored.digest"), col("stored.since"))
    return pages.select(*PAGE_KEYS, "newest.*", since.otherwise(version).alias("since"))


@intermediates()
def refresh_notes(snapshots: DataFrame, folder: str) -> DataFrame:
    """Sync the notes with each page's latest successful snapshot, including edits and deletions.

    A page is parsed, and its notes are rewritten, only when its latest HTML has changed.
    """
    spark = snapshots.sparkSession
    notes = page_notes_table(spark, f"{folder}/notes")
    page_versions = KeyedTable(
        spark, f"{folder}/page_versions", PAGE_VERSIONS, PAGE_KEYS
    )
    target_version = notes.version() + 1
    pending = read_pending_rows(
        notes, filter_successful_fetches(snapshots).withColumn("digest", digest())
    )
    # Pages stay marked as changed until the notes table commits this version, so interruption is safe.
    metadata = pending.drop("html").withColumn("since", lit(None).cast("long"))
    page_versions.merge(
        metadata, lambda fetches: _merge_page_versions(fetches, target_version)
    )
    # Materialize so that a small change set is broadcast and unchanged bodies are not shuffled.
    changed = materialize(page_versions.read().filter(col("since") == target_version))
    bodies = select_fetches_by_id(
        pending.select("snapshot_id", *PAGE_KEYS, "html"), changed
    )
    with small_arrow_batches(spark):
        notes.upsert(extract_outline_notes(parse_page_outlines(bodies), "url"), changed)
    return notes.read().select(*schemas.NOTES.names)


def refresh_note_feed(snapshots: DataFrame, folder: str) -> DataFrame:
    """Append each distinct note to a feed once, with the ID of a snapshot that contained it.

    Consumers can read ``<folder>/feed`` as a stream. The state store holds one digest per note.
    """
    pages = snapshots.select("snapshot_id", "product", "url", "html")
    dedup_key = fingerprint(*schemas.NOTES.names)
    notes = extract_outline_notes(parse_page_outlines(pages), "snapshot_id").withColumn(
        "identity", dedup_key
    )
    new_notes = deduplicate_stream(notes, "identity").drop("identity")
    with small_arrow_batches(snapshots.sparkSession):
        return write_available_now(
            new_notes, f"{folder}/feed", f"{folder}/feed_checkpoint"
        )


def refresh_fetch_windows(
    snapshots: DataFrame, folder: str, late_after: int = 3600
) -> DataFrame:
    """Aggregate crawler metrics by fetch hour, counting each snapshot once.

    A snapshot is ``late`` if it took more than ``late_after`` seconds to arrive.
    """
    table = KeyedTable(
        snapshots.sparkSession, f"{folder}/hours", FETCH_WINDOWS, ("window_start",)
    )
    delay = col("received_at") - col("fetched_at")
    metrics = snapshots.select(
        "snapshot_id",
        hour_start(col("fetched_at")).alias("window_start"),
        lit(1).cast("long").alias("fetches"),
        isnull("html").cast("long").alias("failures"),
        (delay > make_dt_interval(secs=lit(late_after))).cast("long").alias("late"),
        zeroifnull(octet_length("html")).cast("long").alias("n_bytes"),
    )
    pending = read_pending_rows(
        table, deduplicate_stream(metrics, "snapshot_id").drop("snapshot_id")
    )
    sums = [F.sum(name).alias(name) for name in FETCH_WINDOWS.names[1:]]
    table.merge(pending, lambda df: df.groupBy("window_start").agg(*sums))
    return table.read()
