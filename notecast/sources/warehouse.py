"""A catalog namespace of versioned Parquet tables that pipeline runs replace atomically.

Each version is registered as its own external table, and the table name is a view that a single
``ALTER VIEW`` repoints. Unlike changing the table location, this also updates the schema and
bucketing, and takes effect in sessions that have cached the old file listing.
"""

import re
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from notecast.errors import DataFault
from notecast.sources.editions import (
    DatasetVersion,
    VersionedDataset,
    resolve_table_path,
)
from notecast.sources.files import CommitLog, qualify_path, new_temp_dir

# Older versions are dropped from the catalog, but their files are retained.
LISTED_VERSIONS = 3

# An audit receives the current and staged DataFrames, and raises to reject the staged one.
Audit = Callable[[DataFrame, DataFrame], None]


class BucketSpec(NamedTuple):
    """A layout of ``count`` buckets, one file each, hashed and sorted by ``column``."""

    column: str
    count: int


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"not a plain name: {name!r}")
    return name


class Warehouse:
    """Tables named ``<namespace>.<table>``, each a ``VersionedDataset`` in ``<folder>/<table>``.

    The files persist independently of the catalog, so an application with an empty catalog can
    register them again. Only one writer may replace a table at a time. ``audits`` maps table names
    to the check that a new version must pass before it replaces an existing one.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        folder: str,
        audits: Mapping[str, Audit] | None = None,
    ):
        self.spark = spark
        self.audits = audits or {}
        self.namespace = _validate_identifier(namespace)
        # The catalog would resolve a relative path against its own warehouse directory.
        self.folder = qualify_path(spark, folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application exits."""
        return cls(spark, f"notecast_{uuid.uuid4().hex}", new_temp_dir(spark))

    @property
    def signals(self) -> CommitLog:
        """The commit log in which each run records its progress for the next run."""
        return CommitLog(self.spark, f"{self.folder}/_signals")

    def name(self, table: str) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.namespace}.{_validate_identifier(table)}"

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{_validate_identifier(table)}"

    def editions(self, table: str) -> VersionedDataset:
        """Return the versioned dataset that backs the table."""
        return VersionedDataset(self.spark, self.path(table))

    def ensure_namespace(self) -> None:
        """Create the namespace if it is missing."""
        if not self.spark.catalog.databaseExists(self.namespace):
            ddl = f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION {{folder}}"
            self.spark.sql(ddl, folder=self.folder)

    def replace(
        self, table: str, df: DataFrame, buckets: BucketSpec | None = None, **details
    ) -> DataFrame:
        """Create the table or replace its data and schema, then read back the new version.

        Readers see the previous version until the write commits, or if it fails. ``df`` may read
        from the table itself. ``details`` are stored as version metadata.
        """
        dataset = self.editions(table)
        staged_name = dataset.draft()
        self.ensure_namespace()
        if buckets is None:
            df.write.parquet(dataset.path(staged_name))
        else:
            # Partitions and buckets use the same hash, so each bucket becomes one sorted file.
            writer = df.repartition(buckets.count, buckets.column).write.format(
                "parquet"
            )
            writer = writer.bucketBy(buckets.count, buckets.column).sortBy(
                buckets.column
            )
            writer.saveAsTable(
                self.name(f"{table}_{staged_name}"), path=dataset.path(staged_name)
            )
        if table in self.audits and self.is_whole(table):
            staged_df = self.spark.read.schema(df.schema).parquet(
                dataset.path(staged_name)
            )
            self.audits[table](self.read(table), staged_df)
        version = dataset.publish(staged_name, df.schema, buckets=buckets, **details)
        return self.spark.table(self._switch(table, version))

    def restore(self, table: str, number: int) -> DataFrame:
        """Restore the table to version ``number`` without copying data, and return its rows."""
        return self.spark.table(
            self._switch(table, self.editions(table).restore(number))
        )

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """Read version ``number`` (default: current) as a snapshot unaffected by later writes."""
        return self.spark.table(
            self._list_edition(table, self.editions(table).get(number))
        )

    def attach(self, table: str, path: str, schema: StructType) -> str:
        """Register Parquet files as an external table unless it exists, and return its name."""
        return self._list(
            table,
            qualify_path(self.spark, resolve_table_path(self.spark, path)),
            schema,
        )

    def is_whole(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self.editions(table).current() is not None

    def finished(self, table: str, schema: StructType) -> str:
        """Point the table's view at its current version and return the qualified view name.

        Raises NotReady if no ``replace`` has committed, and DataFault if the
        table is missing a column of ``schema``.
        """
        version = self.editions(table).get()
        if missing := set(schema.names) - set(version.schema.names):
            raise DataFault(f"{self.name(table)} lacks the columns {sorted(missing)}")
        self._switch(table, version)
        is_stale = self.editions(table).get().number != version.number
        return self.finished(table, schema) if is_stale else self.name(table)

    def ensure_view(self, view: str, query: str) -> DataFrame:
        """Create a view if it is missing and return its rows. An existing definition is kept."""
        self.ensure_namespace()
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name(view)} AS {query}")
        return self.spark.table(self.name(view))

    def _list(
        self, table: str, path: str, schema: StructType, bucket_clause: str = ""
    ) -> str:
        self.ensure_namespace()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema.toNullable().toDDL()}) "
            f"USING parquet {bucket_clause} LOCATION {{path}}",
            path=path,
        )
        return self.name(table)

    def _list_edition(self, table: str, version: DatasetVersion) -> str:
        bucket_clause = ""
        if version.details["buckets"]:
            column, count = version.details["buckets"]
            bucket_clause = (
                f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {count} BUCKETS"
            )
        return self._list(
            f"{table}_{version.name}", version.path, version.schema, bucket_clause
        )

    def _switch(self, table: str, version: DatasetVersion) -> str:
        """Point the table's view at ``version`` and return that version's external table name."""
        view_name = self.name(table)
        version_table = self._list_edition(table, version)
        catalog = self.spark.catalog
        table_type = (
            catalog.getTable(view_name).tableType
            if catalog.tableExists(view_name)
            else None
        )
        if table_type == "EXTERNAL":
            # Dropping an external table registered by ``attach`` leaves its files in place.
            self.spark.sql(f"DROP TABLE {view_name}")
        command = "ALTER" if table_type == "VIEW" else "CREATE"
        self.spark.sql(f"{command} VIEW {view_name} AS SELECT * FROM {version_table}")
        if version.number > LISTED_VERSIONS:
            *retained, oldest = (
                v.name for v in self.editions(table).history(LISTED_VERSIONS + 1)
            )
            if oldest not in retained:
                self.spark.sql(f"DROP TABLE IF EXISTS {view_name}_{oldest}")
        return version_table
