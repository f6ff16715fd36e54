"""Materialization and column helpers shared by the corpus operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, struct, unhex

from notecast.session import default_settings
from notecast.sources.files import new_intermediate_path, intermediates, materialize

STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage so they survive executor loss.

    Materialize aggregates before joining them back to their source rows: Spark only optimizes a
    skewed join if neither side comes directly from an aggregate.
    """
    with default_settings(rows.sparkSession, STEP_SETTINGS):
        return materialize(rows, path)


def materialize_and_sum(rows: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with ``store`` and sum ``value`` in the same pass. True counts as 1."""
    observation = Observation()
    materialized = store(
        rows.observe(observation, F.sum(value.cast("long")).alias("total"))
    )
    return materialized, observation.get["total"] or 0


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to materialize its result and then clean up its intermediate files."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_intermediate_path(rows.sparkSession)
        with intermediates():
            return store(step(rows, *args, **kwargs), path)

    return wrapper


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``df`` as the build side.

    Use this when joining the texts to a narrow DataFrame that grows with the corpus. It is never
    broadcast, so the plan is the same at any scale, and it is hashed per partition, so the texts
    do not need to be sorted.
    """
    return df.hint("shuffle_hash")


def digest(value: Column | str) -> Column:
    """Return the 20-byte SHA-1 digest of ``value``, for use as a grouping or join key."""
    return unhex(sha1(value))


def pack_columns(rows: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions, and add ``working_cols``."""
    return rows.select(struct("*").alias("row"), *working_cols)


def unpack_columns(packed: DataFrame, **output_cols: Column) -> DataFrame:
    """Restore the packed columns and add ``output_cols``, replacing any with the same name."""
    row = col("row")
    for name in output_cols:
        row = row.withField(name, col(name))
    projected = packed.select(
        "row", *(value.alias(name) for name, value in output_cols.items())
    )
    return projected.select(row.alias("row")).select("row.*")
