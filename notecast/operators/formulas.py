"""Helpers for applying SQL expressions to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword name."""
    return [F.expr(f"{expr} AS {name}") for name, expr in expressions.items()]


def derive_columns(df: DataFrame, *stages: dict[str, str]) -> DataFrame:
    """Add or replace columns in stages; expressions can reference columns from earlier stages.

    Derived columns whose names start with an underscore are temporary and are dropped at the end.
    """
    for stage in stages:
        df = df.withColumns({name: F.expr(expr) for name, expr in stage.items()})
    return df.drop(
        *[name for stage in stages for name in stage if name.startswith("_")]
    )
