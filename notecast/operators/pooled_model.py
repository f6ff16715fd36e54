"""A next-gap model pooled across products, so that products with little history can be forecast.

The model is a ridge regression of the log gap on the product's own history. Training computes the
cross products in a single aggregation, then solves the small system of normal equations.
"""

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    exp,
    greatest,
    lag,
    lit,
    log,
    weekday,
    zeroifnull,
)

from notecast.operators.cadence import product_date_window

FEATURES = (
    "bias",
    "last",
    "second_last",
    "recent",
    "overall",
    "same_weekday",
    "after_alike",
)
RIDGE_PENALTY = 1e-3


def build_gap_features(cadence: DataFrame) -> DataFrame:
    """Build point-in-time features and the target gap per release day, except a product's first."""
    date_window = product_date_window()
    log_previous_gap = log("previous_gap")
    log_next_gap = log("actual")

    def mean_log_gap_by(*group_cols: Column) -> Column:
        """Average the log gaps after the product's earlier days with the same ``group_cols``."""
        group_window = Window.partitionBy("product", *group_cols).orderBy("date")
        mean = avg(log_next_gap).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(mean, col("overall"))

    return (
        cadence.withColumnRenamed("days_until_next_release", "actual")
        .withColumn("previous_gap", lag("actual").over(date_window))
        .withColumns(
            {
                "bias": lit(1.0),
                "last": log_previous_gap,
                "second_last": coalesce(
                    lag(log_previous_gap).over(date_window), log_previous_gap
                ),
                "recent": avg(log_previous_gap).over(date_window.rowsBetween(-7, 0)),
                "overall": avg(log_previous_gap).over(
                    date_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        .withColumns(
            {
                "same_weekday": mean_log_gap_by(weekday("date")),
                "after_alike": mean_log_gap_by(F.round(log_previous_gap)),
            }
        )
        .filter(col("previous_gap").isNotNull())
        .select("product", "date", "previous_gap", "actual", *FEATURES)
    )


def train(features: DataFrame, cutoff_date: datetime.date) -> DataFrame:
    """Train on the gaps that end before ``cutoff_date`` and return one row of weights.

    The ridge penalty shrinks predictions towards the product's own mean, which is also the
    fallback when there is no training data.
    """
    training_data = features.filter(
        date_add("date", col("actual").cast("int")) < cutoff_date
    )
    features_and_target = [*map(col, FEATURES), log("actual") - col("overall")]
    cross_products = [
        array(*[zeroifnull(F.sum(col(x) * y)) for y in features_and_target])
        for x in FEATURES
    ]
    moments = np.array(training_data.agg(*cross_products).first())
    weights = np.linalg.solve(
        moments[:, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES)), moments[:, -1]
    )
    weights[FEATURES.index("overall")] += 1
    return features.sparkSession.range(1, numPartitions=1).select(
        *[lit(weight).alias(name) for name, weight in zip(FEATURES, weights.tolist())]
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted`` gap after each release day, with a minimum of one day."""
    weights = model.first()
    log_gap = sum(weights[name] * col(name) for name in FEATURES)
    predicted = greatest(lit(1.0), exp(log_gap))
    return features.withColumn("predicted", predicted).drop(*FEATURES)
