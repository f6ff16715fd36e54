"""Custom exceptions raised by jobs."""

from pyspark.sql import DataFrame


class DataFault(ValueError):
    """Invalid input that is always rejected, or rejected instead of quarantined in strict mode."""


class NotReady(RuntimeError):
    """A table is missing, or its last write did not finish."""


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise DataFault with a sample row if ``invalid_df`` is not empty."""
    sample_row = invalid_df.first()
    if sample_row is not None:
        raise DataFault(f"{message}: {sample_row.asDict()}")
