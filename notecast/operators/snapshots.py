"""Latest-version selection and change detection for page snapshots.

A page is keyed by product and stripped URL. Bodies are compared by digest and each distinct body
is parsed once, so the cost scales with the number of changes rather than the number of fetches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    median,
    posexplode,
    sha2,
    struct,
    when,
)

from notecast import schemas
from notecast.functions.dates import days_between, step_date
from notecast.functions.text import fingerprint, strip
from notecast.operators.extraction import (
    explode_notes,
    valid_blocks,
    parse_page_outlines,
)
from notecast.operators.ordering import (
    count_after,
    max_before,
    min_after,
    with_running_aggregates,
)
from notecast.session import run_concurrently, small_arrow_batches
from notecast.sources.files import materialize

PAGE_KEYS = ("product", "url")


def digest() -> Column:
    """Return the SHA-256 digest of ``html`` in lower-case hex, or null for a failed fetch."""
    return sha2("html", 256)


def with_page_url(snapshots: DataFrame) -> DataFrame:
    """Strip ``url`` so that it forms the page key together with ``product``."""
    return snapshots.withColumn("url", strip("url"))


def filter_successful_fetches(snapshots: DataFrame) -> DataFrame:
    """Keep the fetches with a non-null body and strip their URLs."""
    successful_fetches = with_page_url(snapshots).filter(col("html").isNotNull())
    return successful_fetches.select(*PAGE_KEYS, "snapshot_id", "fetched_at", "html")


def get_latest_snapshot_ids(fetches: DataFrame) -> DataFrame:
    """Return each page's latest ``snapshot_id`` by ``fetched_at``, breaking ties by highest ID."""
    latest_id = F.max(struct("fetched_at", "snapshot_id"))["snapshot_id"]
    return (
        fetches.groupBy(*PAGE_KEYS)
        .agg(latest_id.alias("snapshot_id"))
        .select("snapshot_id")
    )


def select_fetches_by_id(fetches: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the fetches whose ``snapshot_id`` is in ``ids``, deduplicating redeliveries."""
    return (
        fetches.join(ids, "snapshot_id", "left_semi")
        .select(*fetches.columns)
        .distinct()
    )


def get_latest_per_page(fetches: DataFrame) -> DataFrame:
    """Return each page's latest row, selected on metadata columns to avoid comparing bodies."""
    return select_fetches_by_id(fetches, materialize(get_latest_snapshot_ids(fetches)))


def get_latest_outlines(snapshots: DataFrame) -> DataFrame:
    """Return the outline of each page's latest fetch that has the releases section.

    The latest fetch nearly always has the section, so older fetches are parsed only as a fallback.
    """
    fetches = filter_successful_fetches(snapshots)
    has_section = col("outline.has_section")
    with small_arrow_batches(snapshots.sparkSession):
        latest_outlines = materialize(parse_page_outlines(get_latest_per_page(fetches)))
    # Materialize these few page keys so that they can be broadcast, which avoids shuffling bodies.
    pages_without_section = materialize(
        latest_outlines.filter(~has_section).select(*PAGE_KEYS)
    )
    fallback_outlines = parse_page_outlines(
        fetches.join(pages_without_section, list(PAGE_KEYS), "left_semi")
    ).filter(has_section)
    with small_arrow_batches(snapshots.sparkSession):
        return latest_outlines.filter(has_section).unionByName(
            get_latest_per_page(materialize(fallback_outlines))
        )


def _deduplicate_fetches(snapshots: DataFrame) -> DataFrame:
    """Return one metadata row per fetch, with the body ``digest`` and delivery count ``copies``."""
    return materialize(
        with_page_url(snapshots)
        .groupBy(
            *PAGE_KEYS,
            "snapshot_id",
            "fetched_at",
            "received_at",
            digest().alias("digest"),
        )
        .agg(count("*").alias("copies"))
    )


def _parse_distinct_bodies(snapshots: DataFrame) -> DataFrame:
    """Return the ``digest`` and valid ``blocks`` of each distinct body with a releases section."""
    bodies = snapshots.select("html").dropna().distinct().withColumn("digest", digest())
    outlines = parse_page_outlines(bodies).filter(col("outline.has_section"))
    with small_arrow_batches(snapshots.sparkSession):
        return materialize(outlines.select("digest", valid_blocks().alias("blocks")))


def _filter_changed_versions(versions: DataFrame) -> DataFrame:
    """Keep each page's first version and every version that differs from the ``previous`` one.

    ``later`` counts all subsequent versions of the page, including unchanged ones.
    """
    with_previous = with_running_aggregates(
        versions,
        PAGE_KEYS,
        "fetched_at",
        previous=max_before(
            struct("fetched_at", "snapshot_id", "digest"), "snapshot_id"
        ),
        later=count_after("snapshot_id"),
    )
    return with_previous.filter(~col("digest").eqNullSafe(col("previous.digest")))


def compute_note_transitions(snapshots: DataFrame) -> DataFrame:
    """Return one row per version and note whose count changed from ``before`` to ``after``.

    A page's versions are its distinct fetches that have the releases section.
    """
    fetches, contents = run_concurrently(
        snapshots.sparkSession,
        fetches=lambda: _deduplicate_fetches(snapshots),
        contents=lambda: _parse_distinct_bodies(snapshots),
    ).values()
    before_and_after = _filter_changed_versions(
        fetches.join(contents, "digest", "left_semi")
    ).select(
        *PAGE_KEYS,
        "snapshot_id",
        "fetched_at",
        "later",
        col("previous.snapshot_id").alias("previous_id"),
        col("previous.fetched_at").alias("previous_fetched_at"),
        posexplode(array("previous.digest", "digest")).alias("is_after", "digest"),
    )
    version_cols = [
        "url",
        "snapshot_id",
        "fetched_at",
        "later",
        "previous_id",
        "previous_fetched_at",
    ]
    return (
        explode_notes(
            before_and_after.join(contents, "digest"),
            col("blocks"),
            *version_cols,
            "is_after",
        )
        .groupBy(*version_cols, *schemas.NOTES.names)
        .agg(
            F.sum(1 - col("is_after")).alias("before"), F.sum("is_after").alias("after")
        )
        .filter(col("before") != col("after"))
    )


def note_changes(snapshots: DataFrame) -> DataFrame:
    """Return a change feed with each note's count ``delta`` since the page's previous version."""
    changes = compute_note_transitions(snapshots).filter(col("previous_id").isNotNull())
    delta = (col("after") - col("before")).alias("delta")
    return changes.select(
        "snapshot_id", "previous_id", "fetched_at", *schemas.NOTES.names, delta
    )


def note_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of notes.

    There is one row per page, note and range of consecutive versions that contain the note.
    """
    inserts_and_deletes = materialize(
        compute_note_transitions(snapshots)
        .filter(least("before", "after") == 0)
        .withColumn("note", fingerprint("url", *schemas.NOTES.names))
        .drop("url", "previous_id", "previous_fetched_at")
    )
    next_transition = min_after(
        struct("fetched_at", "snapshot_id", "later"), "snapshot_id"
    )
    intervals = with_running_aggregates(
        inserts_and_deletes, ["note"], "fetched_at", ending=next_transition
    )
    return intervals.filter(col("before") == 0).select(
        *schemas.NOTES.names,
        col("snapshot_id").alias("from_snapshot"),
        col("fetched_at").alias("valid_from"),
        col("ending.fetched_at").alias("valid_to"),
        (col("later") - coalesce("ending.later", lit(-1))).alias("versions"),
    )


def compute_publication_lag(snapshots: DataFrame) -> DataFrame:
    """Compute per-product statistics on the days from a note's stated date to its first fetch.

    Notes in a page's first version are excluded because it is unknown when they appeared. A note
    is ``backdated`` if it is dated before the day of a fetch that did not yet contain it.
    """
    observation = struct("fetched_at", "snapshot_id", "previous_fetched_at")
    lag_days = days_between(step_date("first.fetched_at"), "date")
    return (
        compute_note_transitions(snapshots)
        .groupBy("url", *schemas.NOTES.names)
        .agg(F.min(observation).alias("first"))
        .filter(col("first.previous_fetched_at").isNotNull())
        .groupBy("product")
        .agg(
            count("*").alias("sightings"),
            F.min(lag_days).alias("min_lag"),
            # The exact median stores one counter per distinct lag rather than every value.
            median(lag_days).alias("median_lag"),
            F.max(lag_days).alias("max_lag"),
            count_if(col("date") < step_date("first.previous_fetched_at")).alias(
                "backdated"
            ),
        )
    )


def compute_crawl_health(snapshots: DataFrame) -> DataFrame:
    """Count the failed, unchanged, redelivered and out-of-order fetches for each page."""
    succeeded = col("digest").isNotNull()
    successful_fetch = when(succeeded, struct("fetched_at", "snapshot_id", "digest"))
    enriched_fetches = with_running_aggregates(
        _deduplicate_fetches(snapshots),
        PAGE_KEYS,
        "fetched_at",
        previous=max_before(successful_fetch, "snapshot_id"),
        next_success=min_after(successful_fetch["fetched_at"], "snapshot_id"),
        # Break ties by arrival time so that simultaneous fetches never count as out of order.
        next_arrival=min_after(col("received_at"), "received_at"),
    )
    return enriched_fetches.groupBy(*PAGE_KEYS).agg(
        count("*").alias("fetches"),
        count_if(~succeeded).alias("failures"),
        F.sum(col("copies") - 1).alias("redelivered"),
        count_if(col("digest") == col("previous.digest")).alias("unchanged"),
        count_if(col("next_arrival") < col("received_at")).alias("overtaken"),
        F.max(successful_fetch["fetched_at"]).alias("last_success"),
        count_if(~succeeded & col("next_success").isNull()).alias("failing_streak"),
    )
