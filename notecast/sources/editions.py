"""Versioned datasets that are replaced atomically."""

import datetime
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from notecast.errors import NotReady
from notecast.sources.files import CommitLog, current_data_path, exists, list_subfolders

VERSION_DIR_PREFIX = "edition_"


class DatasetVersion(NamedTuple):
    """A complete snapshot of a dataset. ``details`` holds metadata supplied by the writer."""

    number: int
    name: str
    path: str
    schema: StructType
    published_at: str
    details: dict


@dataclass(frozen=True)
class VersionedDataset:
    """A dataset stored as one subfolder of plain files per version, tracked by a commit log.

    A version is fully written before it is committed, and is never modified, moved or deleted
    afterwards. Publishing therefore writes one small file on any file system, readers get snapshot
    isolation, and earlier versions can be restored.
    """

    spark: SparkSession
    folder: str

    @property
    def _ledger(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/_editions")

    def _edition(self, number: int, commit: dict) -> DatasetVersion:
        name = commit["name"]
        schema = StructType.fromJson(commit["schema"])
        return DatasetVersion(
            number, name, self.path(name), schema, commit["at"], commit["details"]
        )

    def path(self, name: str) -> str:
        """Return the path of the published or staged version ``name``."""
        return f"{self.folder}/{name}"

    def draft(self) -> str:
        """Generate a unique folder name for staging a new version. Names sort chronologically."""
        now = datetime.datetime.now(datetime.UTC)
        return f"{VERSION_DIR_PREFIX}{now:%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"

    def publish(self, name: str, schema: StructType, **details) -> DatasetVersion:
        """Commit the fully written folder ``name`` as the current version."""
        now = datetime.datetime.now(datetime.UTC).isoformat(timespec="seconds")
        commit = dict(
            name=name, schema=schema.toNullable().jsonValue(), at=now, details=details
        )
        return self._edition(self._ledger.append(commit), commit)

    def restore(self, number: int) -> DatasetVersion:
        """Republish the files of version ``number`` under a new version number."""
        version = self.get(number)
        return self.publish(version.name, version.schema, **version.details)

    def current(self) -> DatasetVersion | None:
        """Return the latest published version, or None if nothing has been published."""
        number, commit = self._ledger.latest()
        return self._edition(number, commit) if number else None

    def get(self, number: int | None = None) -> DatasetVersion:
        """Return version ``number``, defaulting to the current version.

        Raises NotReady if the version or its files are missing.
        """
        number, commit = (
            self._ledger.latest() if number is None else self._ledger.read(number)
        )
        if not commit or not exists(self.spark, self.path(commit["name"])):
            raise NotReady(
                f"{self.folder} is missing or only partly written (edition {number})"
            )
        return self._edition(number, commit)

    def history(self, limit: int | None = None) -> list[DatasetVersion]:
        """Return up to ``limit`` versions (all by default), newest first."""
        numbers = range(self._ledger.latest()[0], 0, -1)
        return [self._edition(*self._ledger.read(number)) for number in numbers[:limit]]

    def expendable(self, keep: int = 2) -> list[str]:
        """List the folders that can be deleted while retaining the latest ``keep`` versions.

        Includes orphaned folders from failed writes, but not writes that may still be in progress.
        """
        if keep < 1:
            raise ValueError("the current edition must be kept")
        published = [version.name for version in self.history()]
        latest = max(published, default="")
        retained = published[:keep]
        candidates = (
            name for name in list_subfolders(self.spark, self.folder) if name <= latest
        )
        return [
            self.path(name)
            for name in candidates
            if name.startswith(VERSION_DIR_PREFIX) and name not in retained
        ]


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return the current data folder of a table or export, falling back to ``path`` itself."""
    if exists(spark, f"{path}/_editions"):
        return VersionedDataset(spark, path).get().path
    return current_data_path(path) if exists(spark, current_data_path(path)) else path
