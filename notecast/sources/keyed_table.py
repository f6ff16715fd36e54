"""A Parquet table that supports atomic upserts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from notecast.session import estimate_size_bytes
from notecast.sources.files import CommitLog

MIN_BUCKETS = 8
BUCKET_BYTES = 128 << 20

# Maps each non-empty bucket to its slot (0 or 1).
BucketSlots = dict[int, int]


@dataclass(frozen=True)
class KeyedTable:
    """A table hash-partitioned by ``keys``, so that updates rewrite only the affected buckets.

    Each bucket has two slots. An update overwrites the inactive slots and then commits them as
    active, so a failure before the commit leaves the table unchanged. Only one writer may run at
    a time. When the average bucket exceeds twice ``BUCKET_BYTES``, the table is rebucketed to keep
    update cost independent of table size. Set ``buckets`` to use a fixed bucket count instead.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    buckets: int | None = None

    @property
    def _ledger(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_versions")

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there are no commits."""
        return self._ledger.latest()[0]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest committed version. Call this again after any further writes.

        If ``near`` is given, prune the scan to the buckets that its keys hash to.
        """
        return self._scan(self._touched(self._ledger.latest()[1], near))

    def replace(self, rows: DataFrame) -> None:
        """Replace all rows."""
        self._change(None, lambda existing_df: rows)

    def upsert(self, rows: DataFrame, changed: DataFrame | None = None) -> None:
        """Delete rows matching the keys in ``changed`` (default: ``rows``), then insert ``rows``.

        Keys containing a null never match, so those rows are never deleted.
        """
        keys = (rows if changed is None else changed).select(*self.keys)
        self._change(
            keys,
            lambda existing_df: existing_df.join(
                keys, list(self.keys), "left_anti"
            ).unionByName(rows),
        )

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge existing and new rows with ``merge_fn``, which must process keys independently."""
        self._change(
            rows,
            lambda existing_df: merge_fn(
                existing_df.select(*rows.columns).unionByName(rows)
            ),
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), buckets).cast("int")

    def _scan(self, live: BucketSlots) -> DataFrame:
        paths = [
            f"{self.path}/bucket={bucket}/slot={slot}" for bucket, slot in live.items()
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _touched(self, commit: dict, keys: DataFrame | None) -> BucketSlots:
        live = dict(commit.get("live", []))
        if keys is None or not live:
            return live
        key_buckets = keys.agg(collect_set(self._bucket(commit["buckets"]))).first()[0]
        return {bucket: live[bucket] for bucket in key_buckets if bucket in live}

    def _rewrite(
        self, keys: DataFrame | None, change: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``change`` to the buckets that ``keys`` hash to, or to all buckets if None."""
        version, commit = self._ledger.latest()
        live = dict(commit.get("live", []))
        affected = self._touched(commit, keys)
        unaffected = dict(live.items() - affected.items())
        size_bytes = commit.get("bytes", 0)
        target_buckets = self.buckets or max(size_bytes // BUCKET_BYTES, MIN_BUCKETS)
        buckets = commit["buckets"] if unaffected else target_buckets

        existing_df = self._scan(affected)
        new_slots = self._write_idle_slots(change(existing_df), buckets, live)
        if unaffected.keys() & new_slots.keys():
            raise ValueError(
                "the new rows have keys that were not among the changed ones"
            )
        size_bytes = (
            size_bytes - estimate_size_bytes(existing_df) if unaffected else 0
        ) + estimate_size_bytes(self._scan(new_slots))
        live = sorted((unaffected | new_slots).items())
        self._ledger.write(
            version + 1, {"buckets": buckets, "bytes": size_bytes, "live": live}
        )

    def _change(
        self, keys: DataFrame | None, change: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._rewrite(keys, change)
        _, commit = self._ledger.latest()
        if (
            self.buckets is None
            and commit["bytes"] > 2 * BUCKET_BYTES * commit["buckets"]
        ):
            self._rewrite(None, lambda existing_df: existing_df)

    def _write_idle_slots(
        self, rows: DataFrame, buckets: int, live: BucketSlots
    ) -> BucketSlots:
        """Write ``rows`` to the inactive slots and return the slots that received data."""
        slot_zero_buckets = {bucket for bucket, slot in live.items() if slot == 0}
        # Use a SQL string, since a list of literals costs one JVM call per element.
        slot = expr(f"int(bucket IN ({', '.join(map(str, [-1, *slot_zero_buckets]))}))")
        observation = Observation()
        (
            rows.select(*self.schema.names, self._bucket(buckets).alias("bucket"))
            .withColumn("slot", slot)
            # Rebalance to write few files per bucket while splitting buckets skewed by a hot key.
            .hint("rebalance", "bucket")
            .observe(observation, collect_set("bucket").alias("buckets"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, "overwrite", ["bucket", "slot"])
        )
        return {
            bucket: int(bucket in slot_zero_buckets)
            for bucket in observation.get["buckets"]
        }
