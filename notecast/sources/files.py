"""Working directories and commit logs on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from notecast.errors import DataFault

_intermediate_paths: ContextVar[list | None] = ContextVar("intermediates", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subfolder names of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _check_not_overwriting_input(rows: DataFrame, folder: str) -> None:
    """Raise DataFault if ``rows`` reads from ``folder``, to protect the job's input."""
    spark = rows.sparkSession
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    # Concatenate the paths in the JVM to avoid one Py4J call per file.
    input_files = spark._jvm.org.apache.hadoop.util.StringUtils.arrayToString(
        rows._jdf.inputFiles()
    )
    uri = fs.makeQualified(hadoop_path).toUri()
    if (
        f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath()}/"
        in input_files
    ):
        raise DataFault(f"cannot replace {folder} with rows that are read from it")


def current_data_path(folder: str) -> str:
    """Return the partition path under ``folder`` that ``safe_overwrite`` writes to."""
    return f"{folder}/edition=current"


def safe_overwrite(
    rows: DataFrame, folder: str, format: str = "parquet", **options: str
) -> None:
    """Overwrite ``current_data_path(folder)`` only after the new files are fully written.

    Dynamic partition overwrite stages the new partition and swaps it in once every task has
    succeeded. An empty DataFrame produces no partition, so it requires a second write.
    """
    _check_not_overwriting_input(rows, folder)
    if "edition" in map(str.lower, rows.columns):
        raise DataFault(
            f"the column name 'edition' is taken by the subfolder of {folder}"
        )
    observation = Observation()
    (
        rows.observe(observation, count("*").alias("rows"))
        .withColumn("edition", lit("current"))
        .write.option("partitionOverwriteMode", "dynamic")
        .save(folder, format, "overwrite", "edition", **options)
    )
    if not observation.get["rows"]:
        rows.limit(0).write.save(
            current_data_path(folder), format, "overwrite", **options
        )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="notecast-"))
    return sc.getCheckpointDir()


def new_temp_dir(spark: SparkSession) -> str:
    """The URI of a new folder under ``spark.checkpoint.dir``, removed when the application ends."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{_get_checkpoint_dir(spark)}/notecast-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a temporary path that is deleted when the enclosing ``intermediates`` block exits."""
    temp_dir = new_temp_dir(spark)
    tracked_paths = _intermediate_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(_resolve_hadoop_path(spark, temp_dir))
    return f"{temp_dir}/rows"


@contextmanager
def intermediates() -> Iterator[None]:
    """On exit, delete the intermediate results materialized by the block or decorated function."""
    tracked_paths = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for fs, hadoop_path in tracked_paths:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` (temporary by default) and read them back.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    path = path or new_intermediate_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of small JSON records, numbered from 1 and written atomically."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict]:
        """Return the latest ``(number, record)``, or ``(0, {})`` if the log is empty."""
        fs, pattern = _resolve_hadoop_path(self.spark, f"{self.folder}/[0-9]*.json")
        statuses = fs.globStatus(pattern)
        if not statuses:
            return 0, {}
        latest_file = statuses[len(statuses) - 1].getPath().getName()
        return self.read(int(latest_file.removesuffix(".json")))

    def read(self, number: int) -> tuple[int, dict]:
        """Return ``(number, record)``, with an empty record if it does not exist."""
        fs, hadoop_path = _resolve_hadoop_path(
            self.spark, f"{self.folder}/{number:010d}.json"
        )
        if not fs.exists(hadoop_path):
            return number, {}
        stream = fs.open(hadoop_path)
        try:
            return number, json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, number: int, record: dict) -> None:
        """Commit record ``number``; raise FileExistsError if another writer committed it first."""
        fs, final_path = _resolve_hadoop_path(
            self.spark, f"{self.folder}/{number:010d}.json"
        )
        _, temp_path = _resolve_hadoop_path(
            self.spark, f"{self.folder}/draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise FileExistsError(f"record {number} already exists in {self.folder}")

    def append(self, record: dict) -> int:
        """Append a record to the log and return its number."""
        number = self.latest()[0] + 1
        self.write(number, record)
        return number
