"""Detect row-level changes between two versions of a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from notecast.errors import require_empty
from notecast.functions.text import fingerprint
from notecast.operators.formulas import to_aliased_columns


def count_row_changes(
    before: DataFrame, after: DataFrame, *group_cols: str
) -> DataFrame:
    """Count ``rows_before``, ``rows_after``, ``added`` and ``removed``, grouped by ``group_cols``.

    Rows are compared on the columns common to both sides. The comparison is null-safe and counts
    every duplicate. Row fingerprints are shuffled instead of full rows, and are pre-aggregated first.
    """
    common_cols = [name for name in before.columns if name in after.columns]
    row_hash = fingerprint(*common_cols).alias("_content")
    old_df, new_df = (
        df.select(*group_cols, row_hash, lit(is_new).alias("_is_new"))
        for df, is_new in ((before, False), (after, True))
    )
    return (
        old_df.union(new_df)
        .groupBy(*group_cols, "_content")
        .agg(
            *to_aliased_columns(_old="count_if(NOT _is_new)", _new="count_if(_is_new)")
        )
        .groupBy(*group_cols)
        .agg(
            *to_aliased_columns(
                rows_before="nvl(sum(_old), 0)",
                rows_after="nvl(sum(_new), 0)",
                added="nvl(sum(greatest(_new - _old, 0)), 0)",
                removed="nvl(sum(greatest(_old - _new, 0)), 0)",
            )
        )
    )


def make_row_loss_audit(
    max_loss_ratio: float,
) -> Callable[[DataFrame, DataFrame], None]:
    """Create an audit that limits the fraction of existing rows that may be removed or changed.

    The audit raises DataFault above ``max_loss_ratio``. This prevents an empty crawl, caused by an
    outage or a site redesign, from wiping the table.
    """

    def audit(current: DataFrame, candidate: DataFrame) -> None:
        exceeds_threshold = col("removed") > max_loss_ratio * col("rows_before")
        message = f"over {100 * max_loss_ratio:g}% of the stored rows would be lost"
        require_empty(
            count_row_changes(current, candidate).filter(exceeds_threshold), message
        )

    return audit
