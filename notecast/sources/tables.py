"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from notecast import schemas
from notecast.errors import DataFault, NotReady
from notecast.session import repartition_small_input
from notecast.sources.editions import resolve_table_path
from notecast.sources.files import exists

INPUT_SCHEMAS = {
    "release_sources": schemas.SOURCES,
    "release_pages": schemas.PAGES,
    "page_snapshots": schemas.SNAPSHOTS,
    "release_notes": schemas.NOTES,
    "product_catalog": schemas.CATALOG,
    "forecast_steps": schemas.FORECAST_STEPS,
    "gap_models": schemas.MODELS,
    "run_triggers": schemas.TRIGGERS,
    "broken_pages": schemas.PAGES,
    "pages": schemas.WEB_PAGES,
}
# By default Spark skips files a week older than the newest, which can miss restored or moved files.
UNLIMITED_FILE_AGE = "3650000d"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet input with ``schema``; raise DataFault if a column is missing.

    Spark would otherwise fill the column with nulls, and the job would overwrite valid data with
    empty results.
    """
    path = resolve_table_path(spark, path)
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise DataFault(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def table_path(folder: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(table_path(folder, table))


def scan_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``release_notes`` table."""
    return read_table(spark, folder, "release_notes")


def read_pages(
    spark: SparkSession, folder: str, table: str = "release_pages"
) -> DataFrame:
    """Read a table of pages for parsing, repartitioning it if it is small.

    Pages compress well, so even a small file is expensive to parse.
    """
    return repartition_small_input(read_table(spark, folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = 1 << 40
) -> DataFrame:
    """Read an input table as a streaming file source."""
    if not exists(spark, table_path(folder, table)):
        raise NotReady(f"{table_path(folder, table)} does not exist")
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        # A literal streaming path must be a folder; a glob also matches a single file.
        .parquet(f"{folder}/{{{table}.parquet}}")
    )
