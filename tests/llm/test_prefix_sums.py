from pyspark.sql.functions import expr

from notecast.llm.prefix_sums import with_prefix_sums
from tests.support.compare import assert_same_rows


def test_two_level_prefix_sums_match_running_sums(spark):
    ids = range(-40, 160)
    df = spark.range(ids.start, ids.stop).selectExpr("id", "pmod(id, 2) AS odd")
    result = with_prefix_sums(df, expr("floor(id / 7)"), ["id"], ["id"], ["odd"], 4)
    expected = [
        (n, n % 2, sum(range(ids[n % 2], n, 2)), sum(ids[n % 2 :: 2])) for n in ids
    ]
    assert_same_rows(result, expected)
