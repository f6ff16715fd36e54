"""Helpers for inspecting physical plans."""

import contextlib
import io
import re
from collections import Counter
from unittest.mock import patch

from pyspark.sql.functions import array_repeat, explode, lit, spark_partition_id

from notecast.operators import models
from notecast.sources.files import materialize


def get_formatted_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_formatted_plan(df), re.MULTILINE)


def with_skewed_product(df):
    """Union ``df`` with eight copies under one hot product key and materialize as eight files."""
    hot_df = df.withColumn("product", explode(array_repeat(lit("hot"), 8)))
    return materialize(df.union(hot_df).repartition(8))


@contextlib.contextmanager
def series_per_fitting_task():
    """Yield a list that is filled on exit with the series count per task of the last model fit."""
    series_counts = []
    with patch.object(models, "decompose", wraps=models.decompose) as decompose_spy:
        yield series_counts
    partition_ids = (
        decompose_spy.call_args.args[0]
        .filter("bucket = 0")
        .select(spark_partition_id())
    )
    series_counts += Counter(partition_ids.collect()).values()
