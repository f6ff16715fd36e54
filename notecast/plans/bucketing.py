"""Co-bucketed notes and catalog tables, so later runs can join them without shuffling notes.

Bucketing by product would be skewed: a product with a third of the notes would land in one file.
Both tables are therefore bucketed by a salted key, ``slot``. Most products have one salt value. A
skewed product has several, with its notes distributed across them and its catalog row replicated
for each. The join is then a sort-merge of two files per bucket, and reading a single product
scans only its buckets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from notecast import schemas
from notecast.operators import charts
from notecast.sources.files import intermediates, materialize
from notecast.sources.warehouse import BucketSpec, Warehouse

NOTES_BY_SLOT = "notes_by_slot"
CATALOG_BY_SLOT = "catalog_by_slot"
NOTES_PER_BUCKET = 4_000_000
# MAX_BUCKETS matches Spark's bucket limit.
MIN_BUCKETS, MAX_BUCKETS = 16, 100_000
SLOTS_PER_BUCKET = 2


def _slot(salt: Column) -> Column:
    """Build the salted key as one column, since bucket pruning and joins need the full key."""
    return concat(salt, lit(":"), "product").alias("slot")


def _with_shares(rows: DataFrame, shares: dict[str, int]) -> DataFrame:
    # Safe to broadcast: fewer than SLOTS_PER_BUCKET * MAX_BUCKETS products can need salting.
    skewed = rows.sparkSession.createDataFrame(
        list(shares.items()), "product string, shares int"
    )
    return rows.join(broadcast(skewed), "product", "left").fillna(1, ["shares"])


@intermediates()
def _plan_buckets(notes: DataFrame, buckets: int | None) -> tuple[int, dict[str, int]]:
    """Return the bucket count and the number of salt values for each skewed product."""
    note_counts = materialize(notes.dropna(subset="product").groupBy("product").count())
    total = note_counts.agg(F.sum("count")).first()[0] or 0
    buckets = buckets or min(max(total // NOTES_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)
    num_salts = ceil(col("count") / max(total / (SLOTS_PER_BUCKET * buckets), 1))
    return buckets, dict(
        note_counts.filter(num_salts > 1).select("product", num_salts).collect()
    )


@dataclass(frozen=True)
class BucketedNotes:
    """Matching versions of both tables. ``shares`` maps each skewed product to its salt count."""

    notes: DataFrame
    catalog: DataFrame
    shares: dict[str, int]

    @classmethod
    def open(cls, warehouse: Warehouse) -> "BucketedNotes":
        """Read the current catalog and its matching notes version, even during an overwrite."""
        catalog = warehouse.editions(CATALOG_BY_SLOT).get()
        notes = warehouse.editions(NOTES_BY_SLOT).get(catalog.details["notes_edition"])
        return cls(
            warehouse.read(NOTES_BY_SLOT, notes.number),
            warehouse.read(CATALOG_BY_SLOT, catalog.number),
            notes.details["shares"],
        )

    def only(self, product: str | None) -> "BucketedNotes":
        """Filter both tables to one product, using bucket pruning."""
        salts = range(self.shares.get(product, 1) if product is not None else 0)
        predicate = col("slot").isin([f"{salt}:{product}" for salt in salts])
        return BucketedNotes(
            self.notes.filter(predicate), self.catalog.filter(predicate), self.shares
        )

    def scan(self) -> DataFrame:
        """Return the notes without the salted key."""
        return self.notes.select(*schemas.NOTES.names)

    def timeline_points(self) -> DataFrame:
        """Build the timeline points without an exchange, regardless of catalog size."""
        return charts.timeline_points(self.notes, self.catalog, key="slot")


def bucket_catalog(catalog: DataFrame, warehouse: Warehouse) -> BucketedNotes:
    """Overwrite the bucketed catalog to match the bucketed notes, leaving the notes unchanged."""
    notes = warehouse.editions(NOTES_BY_SLOT).get()
    salt = explode(sequence(lit(0), col("shares") - 1))
    replicated = _with_shares(catalog, notes.details["shares"]).withColumn(
        "share", salt
    )
    salted = replicated.select(_slot(col("share")), "productname", "colors")
    bucket_spec = BucketSpec(*notes.details["buckets"])
    warehouse.replace(CATALOG_BY_SLOT, salted, bucket_spec, notes_edition=notes.number)
    return BucketedNotes.open(warehouse)


def bucket_notes(
    notes: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    buckets: int | None = None,
) -> BucketedNotes:
    """Overwrite both bucketed tables. By default, ``buckets`` is derived from the note count."""
    buckets, salt_counts = _plan_buckets(notes, buckets)
    cols = schemas.NOTES.names
    # Salting by row position spreads even exact duplicates. Sort first for deterministic retries.
    df = _with_shares(notes.select(*cols), salt_counts).sortWithinPartitions(
        F.hash(*cols), *cols
    )
    salt = pmod(xxhash64(monotonically_increasing_id()), "shares")
    salted = df.select(*cols, _slot(salt))
    warehouse.replace(
        NOTES_BY_SLOT, salted, BucketSpec("slot", buckets), shares=salt_counts
    )
    return bucket_catalog(catalog, warehouse)
