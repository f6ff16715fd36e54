import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, input_file_name

from notecast.operators.ordering import (
    count_after,
    max_before,
    min_after,
    number_rows,
    with_running_aggregates,
)
from tests.support.compare import assert_same_rows


def test_row_numbering_spans_range_partitions_and_splits_skewed_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, id % 1000) AS key"
    )
    numbered_df = number_rows(skewed_df, desc("key"))
    keys = sorted((row.key for row in skewed_df.collect()), reverse=True)
    assert_same_rows(numbered_df, enumerate(keys))
    rows_per_task = numbered_df.groupBy(input_file_name()).count()
    assert rows_per_task.agg(F.max("count")).first()[0] < len(keys) / 4


def test_running_aggregates_span_hour_boundaries(spark):
    rng = random.Random(5)
    start = datetime(2021, 6, 1)
    rows = [
        (
            rng.choice("aab"),
            start + timedelta(minutes=20 * rng.randrange(40)),
            number,
            rng.choice([None, rng.randrange(1000)]),
        )
        for number in range(300)
    ]
    expected = []
    for row in rows:
        preceding = [
            other[3] for other in rows if other[0] == row[0] and other[:3] < row[:3]
        ]
        following = [
            other[3] for other in rows if other[0] == row[0] and other[:3] > row[:3]
        ]
        high = max(set(preceding) - {None}, default=None)
        low = min(set(following) - {None}, default=None)
        expected.append((*row, high, low, len(following)))
    result = with_running_aggregates(
        spark.createDataFrame(
            rows, "key string, at timestamp_ntz, number int, value int"
        ),
        ["key"],
        "at",
        high=max_before(col("value"), "number"),
        low=min_after(col("value"), "number"),
        later=count_after("number"),
    )
    assert_same_rows(result, expected)
