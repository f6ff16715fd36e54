"""Small DataFrames for the corpus tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"row key doc version rank block salt host origin part serial result data words".split(),
    *"lines deleted found owner text_hash group copy node edits original record_id".split(),
    "a.b `c`",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that share no significant sequence with those of other seeds."""
    rng = random.Random(seed)
    letters = (rng.choices("abcdefghé", k=rng.randint(3, 8)) for _ in range(n_words))
    return " ".join(map("".join, letters))


LONG_TEXT = "\n".join(generate_text(9000 + line, 20) for line in range(3000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "x",
    "é世界🙂 \xa0\u2003\x00\x1c ẞ",
    "a" * 3000,
    LONG_TEXT,
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts numbered from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return table(spark, pairs, "doc_id long, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame, cached in the JVM so that scans do not need Python."""
    return spark.createDataFrame(rows, schema).coalesce(3).cache()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
