"""Build the data for the timeline and forecast charts: points, axes, legend and initial range.

The catalog grows with the number of products, so it has no broadcast hint. Spark broadcasts it
while it is under ``spark.sql.autoBroadcastJoinThreshold``; above that it uses a shuffle join, and
AQE splits any skewed product partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    trunc,
)

from notecast.functions.dates import day_start, format_chart_date
from notecast.operators.cadence import count_daily_releases, filter_dated_notes
from notecast.operators.ordering import number_rows
from notecast.sources.files import materialize

# Labels for forecast points displayed alongside the notes.
FORECAST_TYPE = "Forecasted Release Note"
FORECAST_DESCRIPTION = "Forecasted Timerange for Next Release Note"
HELP_LINK = "https://help.example/forecast"
# Number of most recent notes in a chart's initial view.
NOTES_IN_VIEW = 101


def tally(notes: DataFrame) -> DataFrame:
    """Count ``notes`` per product, type and date, including null keys.

    The result can be used instead of the raw notes to compute the axis, legend, ranges and unknown
    products.
    """
    return notes.groupBy("product", "release_type", "date").agg(
        count("*").alias("notes")
    )


def _note_count(df: DataFrame) -> Column:
    return F.sum("notes") if "notes" in df.columns else count("*")


def lookup_product(
    df: DataFrame, catalog: DataFrame, key: str = "product"
) -> DataFrame:
    """Join the catalog to add ``productname`` and ``colors``, dropping unknown products."""
    return df.join(catalog, key)


def find_unknown_products(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the products missing from the catalog, with their row count in ``rows``."""
    product_counts = df.groupBy("product").agg(_note_count(df).alias("rows"))
    unknown_products = product_counts.join(catalog, "product", "left_anti")
    return unknown_products.withColumn("reason", lit("unknown_product"))


def select_product(df: DataFrame, product: Column | str) -> DataFrame:
    """Return the rows for the given product."""
    return df.filter(col("product") == product)


def timeline_points(
    notes: DataFrame, catalog: DataFrame, key: str = "product"
) -> DataFrame:
    """Return one chart point per dated note that matches the catalog on the join key ``key``."""
    return lookup_product(filter_dated_notes(notes), catalog, key).select(
        "date",
        col("release_type").alias("release"),
        col("description").alias("tip"),
        col("hyperlink").alias("url"),
        "product",
        "productname",
        "colors",
        format_chart_date("date").alias("date_pretty"),
    )


def find_unchartable_notes(notes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the notes that cannot be plotted, with the ``reason``.

    Once materialized, the set of unknown products is usually small enough to broadcast even when
    the catalog is not, which avoids shuffling the notes.
    """
    unknown_products = materialize(find_unknown_products(notes, catalog).drop("rows"))
    undated_notes = notes.filter(isnull("date")).withColumn("reason", lit("undated"))
    return undated_notes.unionByName(
        filter_dated_notes(notes).join(unknown_products, "product")
    )


def annotate_forecast(targets: DataFrame, link: str = HELP_LINK) -> DataFrame:
    """Add the ``release``, ``tip`` and ``url`` display columns to forecast rows."""
    return targets.withColumns(
        {
            "release": lit(FORECAST_TYPE),
            "tip": lit(FORECAST_DESCRIPTION),
            "url": lit(link),
        }
    )


def forecast_points(
    targets: DataFrame, catalog: DataFrame, *extra_cols: str, link: str = HELP_LINK
) -> DataFrame:
    """Return one chart point per forecast row of a known product, with ``extra_cols`` appended."""
    return lookup_product(annotate_forecast(targets, link), catalog).select(
        "product",
        "productname",
        "colors",
        "release",
        "tip",
        "url",
        "target",
        "target_lower",
        "target_upper",
        format_chart_date("target").alias("date_pretty_target"),
        format_chart_date("target_lower").alias("date_pretty_lower"),
        format_chart_date("target_upper").alias("date_pretty_upper"),
        *extra_cols,
    )


def number_newest_first(notes: DataFrame) -> DataFrame:
    """Number all notes by descending date, breaking ties on the other columns. Nulls sort last."""
    tiebreakers = map(
        asc_nulls_last, ("product", "release_type", "description", "hyperlink")
    )
    return number_rows(notes, desc_nulls_last("date"), *tiebreakers)


def _aggregate_usage(notes: DataFrame, group_col: str) -> DataFrame:
    grouped = (
        filter_dated_notes(notes).filter(col(group_col).isNotNull()).groupBy(group_col)
    )
    return grouped.agg(
        _note_count(notes).alias("notes"), F.max("date").alias("newest_date")
    )


def append_forecast_category(release_types: DataFrame, targets: DataFrame) -> DataFrame:
    """Append the forecast category, with zero notes and a null date, if ``targets`` has rows."""
    category = targets.limit(1).select(
        lit(FORECAST_TYPE).alias("release_type"), lit(0).alias("notes")
    )
    return release_types.unionByName(category, allowMissingColumns=True)


def build_type_domain(notes: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Build the category axis, ordering release types by most recent use.

    The forecast category is added last if ``targets`` has rows.
    """
    release_types = _aggregate_usage(notes, "release_type")
    if targets is not None:
        release_types = append_forecast_category(release_types, targets)
    return number_rows(
        release_types, desc_nulls_last("newest_date"), col("release_type")
    )


def build_product_domain(notes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the legend: known products with name and colour, ranked by most recent release."""
    known_products = lookup_product(_aggregate_usage(notes, "product"), catalog)
    legend = number_rows(known_products, desc("newest_date"), col("product"))
    return legend.select(
        "product", "position", "productname", "colors", "notes", "newest_date"
    )


def get_recent_range(notes: DataFrame, in_view: int = NOTES_IN_VIEW) -> DataFrame:
    """Return one row with the ``range_start`` and ``range_end`` of the latest ``in_view`` notes."""
    latest_notes = filter_dated_notes(notes).orderBy(desc("date")).limit(in_view)
    if "notes" in notes.columns:
        dates = array_repeat("date", least("notes", lit(in_view)).cast("int"))
        return get_recent_range(
            latest_notes.select(explode(dates).alias("date")), in_view
        )
    return latest_notes.agg(
        F.min("date").alias("range_start"), F.max("date").alias("range_end")
    )


def get_forecast_extent(targets: DataFrame) -> DataFrame:
    """Return one row with the latest upper bound across all forecasts."""
    return targets.agg(F.max("target_upper").alias("range_end"))


def compute_chart_ranges(
    notes: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Compute the initial range of the timeline chart and, given ``targets``, the forecast chart."""
    range_end_entries = [lit("timeline"), day_start(col("range_end"))]
    if targets is not None:
        range_end_entries += [lit("forecast"), get_forecast_extent(targets).scalar()]
    return (
        get_recent_range(notes)
        .withColumn("ends", create_map(*range_end_entries))
        .select("range_start", explode("ends").alias("chart", "range_end"))
        .select(
            "chart", day_start(col("range_start")).alias("range_start"), "range_end"
        )
    )


def most_active_product(notes: DataFrame) -> Column:
    """Return a scalar subquery for the product with the most notes, breaking ties by product key."""
    product_counts = notes.groupBy("product").count()
    return (
        product_counts.orderBy(desc("count"), "product")
        .limit(1)
        .select("product")
        .scalar()
    )


def build_product_layer(
    notes: DataFrame, targets: DataFrame, product: Column | str
) -> DataFrame:
    """Combine one product's ``history`` and ``forecast`` points on a shared time axis."""
    history_layer = filter_dated_notes(notes).select(
        "product",
        lit("history").alias("layer"),
        col("release_type").alias("release"),
        col("description").alias("tip"),
        day_start(col("date")).alias("shown_at"),
    )
    forecast_layer = annotate_forecast(targets).select(
        "product",
        lit("forecast").alias("layer"),
        "release",
        "tip",
        col("target").alias("shown_at"),
    )
    points = select_product(history_layer.unionByName(forecast_layer), product)
    return points.withColumn("date_pretty", format_chart_date("shown_at"))


def recent_notes_by_product(
    notes: DataFrame, in_view: int = NOTES_IN_VIEW
) -> DataFrame:
    """Return each product's latest ``in_view`` notes, including ties, with their date range.

    Ranges are computed from daily counts to avoid ranking all of a product's notes in one task.
    """
    latest_first_window = Window.partitionBy("product").orderBy(desc("date"))
    # Materialize the ranges so Spark knows their size and can use a broadcast join or a skew join.
    ranges = materialize(
        count_daily_releases(notes)
        .withColumn(
            "newer", F.sum("releases").over(latest_first_window) - col("releases")
        )
        .filter(col("newer") < in_view)
        .groupBy("product")
        .agg(F.min("date").alias("range_start"), F.max("date").alias("range_end"))
    )
    recent_notes = notes.join(ranges, "product").filter(
        col("date") >= col("range_start")
    )
    return recent_notes.select(*notes.columns, "range_start", "range_end")


def build_monthly_overview(notes: DataFrame) -> DataFrame:
    """Count notes and distinct products per month and type, zero-filling missing months."""
    typed_notes = filter_dated_notes(notes).filter(col("release_type").isNotNull())
    counts = materialize(
        typed_notes.groupBy(trunc("date", "month").alias("month"), "release_type").agg(
            count("*").alias("notes"), count_distinct("product").alias("products")
        )
    )
    months = counts.agg(
        sequence(F.min("month"), F.max("month"), expr("INTERVAL '1' MONTH"))
    )
    totals = counts.groupBy("month").agg(F.sum("notes").alias("month_notes"))
    cumulative_window = Window.partitionBy("release_type").orderBy("month")
    return (
        counts.select("release_type")
        .distinct()
        .withColumn("months", months.scalar())
        .select(explode("months").alias("month"), "release_type")
        .join(counts, ["month", "release_type"], "left")
        .fillna(0)
        .join(totals, "month", "left")
        .select(
            *counts.columns,
            F.sum("notes").over(cumulative_window).alias("notes_to_date"),
            (col("notes") / col("month_notes")).alias("share"),
        )
    )
