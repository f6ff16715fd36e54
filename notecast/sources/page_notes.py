"""The release notes table, keyed by page for incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from notecast import schemas
from notecast.functions.text import link_base_url
from notecast.sources.keyed_table import KeyedTable

PAGE_NOTES = schemas.struct(schemas.NOTES, url=schemas.STRING)


def page_notes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the notes table keyed by ``product`` and page ``url``."""
    return KeyedTable(spark, path, PAGE_NOTES, ("product", "url"))


def with_page_url(notes_df: DataFrame) -> DataFrame:
    """Add the page ``url`` from each note's hyperlink. Links without an anchor have no page URL."""
    return notes_df.withColumn("url", link_base_url(col("hyperlink")))
