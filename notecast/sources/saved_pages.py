"""Readers for pages saved as individual UTF-8 files and their JSON Lines metadata manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    substr,
    when,
)

from notecast import schemas
from notecast.errors import require_empty
from notecast.sources.files import qualify_path

# By default a task gets only a few dozen files, too few to amortize its startup overhead.
SMALL_FILE_CONF = {"spark.sql.files.openCostInBytes": "8KB"}


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest that maps each ``file`` to its ``page_id``, ``product`` and ``url``.

    ``file`` is relative to the saved pages folder. Fails on malformed lines, duplicate files, and
    files that Spark would ignore because a path component starts with ``_`` or ``.``.
    """
    manifest_df = spark.read.schema(schemas.MANIFEST).json(path, mode="FAILFAST")
    manifest_df = manifest_df.withColumn("file", regexp_replace("file", r"^(\./)+", ""))
    error_reason = when(col("count") > 1, "listed twice").when(
        col("file").rlike(r"(^|/)[_.]|\._COPYING_$"), "hidden name"
    )
    validation_df = (
        manifest_df.groupBy("file").count().select("file", error_reason.alias("fault"))
    )
    require_empty(validation_df.dropna(subset="fault"), "unusable manifest entry")
    return manifest_df


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-empty files under ``folder`` as relative path ``file``, ``n_bytes`` and ``html``."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    root = qualify_path(spark, folder).rstrip("/") + "/"
    return files_df.select(
        substr("path", lit(len(root) + 1)).alias("file"),
        col("length").alias("n_bytes"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )
