"""Data quality checks for cross-table consistency and chart requirements."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    when,
)

from notecast import schemas
from notecast.functions.dates import as_of_date
from notecast.functions.text import (
    TYPE_LABELS,
    is_blank,
    link_base_url,
    link_anchor,
    strip,
)
from notecast.operators.cadence import count_daily_releases
from notecast.operators.extraction import parse_page_outlines, union_feeds
from notecast.sources.files import materialize


def audit_notes(notes: DataFrame, today: datetime.date | None = None) -> DataFrame:
    """Count each product's duplicate notes and those failing date, type, text or link checks."""
    failure_conditions = {
        "undated": col("date").isNull(),
        "future": col("date") > as_of_date(today),
        "untyped": col("release_type").isNull(),
        "unmapped": ~col("release_type").isin(*TYPE_LABELS.values()),
        "blank": is_blank("description"),
        "unlinked": link_anchor(col("hyperlink")).isNull(),
    }
    copies = col("copies")
    failure_counts = [
        F.sum(when(failed, copies).otherwise(0)).alias(name)
        for name, failed in failure_conditions.items()
    ]
    return (
        notes.groupBy(*schemas.NOTES.names)
        .agg(F.count("*").alias("copies"))
        .groupBy("product")
        .agg(
            F.sum(copies).alias("notes"),
            *failure_counts,
            F.sum(copies - 1).alias("repeated"),
        )
    )


def find_cross_posted_notes(notes: DataFrame) -> DataFrame:
    """Find descriptions published by more than one product on the same day."""
    return (
        count_daily_releases(notes.filter(~is_blank("description")), "description")
        .groupBy("date", "description")
        .agg(
            F.count("*").alias("products"),
            F.sum("releases").alias("notes"),
            F.min("product").alias("first_product"),
        )
        .filter(col("products") > 1)
    )


def check_permalinks(notes: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each distinct link with its ``status``: ok, no_anchor, no_page or no_heading."""
    fetched_pages = pages.filter(col("html").isNotNull()).select(
        strip("url").alias("address"), "html"
    )
    # A null anchor represents the page itself.
    anchors = array_append("outline.headings.id", lit(None).cast("string"))
    link_targets = materialize(
        parse_page_outlines(fetched_pages)
        .select("address", explode(anchors).alias("anchor"))
        .distinct()
    )
    page_urls = link_targets.filter(col("anchor").isNull()).drop("anchor")
    link = col("hyperlink")
    base_url = coalesce(link_base_url(link), link)
    anchor = link_anchor(link)
    status = (
        when(col("anchor").isNull(), "no_anchor")
        .when(col("has_heading"), "ok")
        .when(col("has_page"), "no_heading")
        .otherwise("no_page")
    )
    return (
        notes.filter(link.isNotNull())
        .groupBy(base_url.alias("address"), anchor.alias("anchor"))
        .agg(F.count("*").alias("notes"))
        .join(
            link_targets.withColumn("has_heading", lit(True)),
            ["address", "anchor"],
            "left",
        )
        .join(page_urls.withColumn("has_page", lit(True)), "address", "left")
        .withColumn("hyperlink", concat_ws("#", "address", "anchor"))
        .select("hyperlink", "notes", status.alias("status"))
    )


def compute_product_coverage(
    catalog: DataFrame,
    sources: DataFrame,
    notes: DataFrame,
    models: DataFrame,
    steps: DataFrame,
) -> DataFrame:
    """Report which tables contain each product and flag charted products not in the catalog."""
    tables_to_count = {"sources": sources, "notes": notes, "forecast_rows": steps}
    null_status = lit(None).cast("string").alias("status")
    occurrences = union_feeds(
        models.select("product", lit("models").alias("table"), "status"),
        *[
            df.select("product", lit(name).alias("table"), null_status)
            for name, df in (tables_to_count | {"catalog": catalog}).items()
        ],
    )
    # Count first so the large aggregation has no string aggregates and can use hash aggregation.
    row_counts = occurrences.groupBy("product", "table", "status").count()
    table, count = col("table"), col("count")
    is_charted = greatest("notes", "forecast_rows") > 0
    return (
        row_counts.groupBy("product")
        .agg(
            bool_or(table == "catalog").alias("in_catalog"),
            *[
                F.sum(when(table == name, count).otherwise(0)).alias(name)
                for name in tables_to_count
            ],
            F.max("status").alias("model_status"),
        )
        .withColumn("breaks_chart", is_charted & ~col("in_catalog"))
    )
