"""Test helper for feeding a streaming job one file at a time."""

import os
import time

from notecast.sources.tables import stream_table
from tests.support.odd_tables import write_rows


class Inbox:
    """A streaming source table that receives Parquet files one at a time."""

    def __init__(self, spark, tmp_path, table: str):
        self.spark = spark
        self.folder = tmp_path / "input"
        self.table = table
        self.state = tmp_path / "state"
        self.files = 0

    def deliver(self, *rows: tuple, days_old: int = 0) -> None:
        self.files += 1
        path = self.folder / f"{self.table}.parquet" / f"{self.files}.parquet"
        write_rows(path, self.table, rows)
        os.utime(path, (time.time() - 86400 * days_old,) * 2)

    def refresh(self, job):
        """Run ``job`` with one micro-batch per new file."""
        stream = stream_table(
            self.spark, str(self.folder), self.table, bytes_per_batch=1
        )
        return job(stream, str(self.state))

    def forget_last_batch(self) -> None:
        """Force Spark to replay the last micro-batch, simulating a failure just before commit."""
        (commits_dir,) = self.state.glob("*_checkpoint/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)
