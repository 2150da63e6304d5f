"""Validate contribution updates and select the latest version of each contribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTRIBUTION_CODE = "contribution_code"

# Order by the source's change timestamp; the arrival sequence number only breaks ties.
VERSION_ORDER = ("changed_at", "update_id")


def update_rejection_reason() -> Column:
    """Return the reason an update is rejected, or null if it is valid."""
    return F.when(F.col(CONTRIBUTION_CODE).isNull(), "missing_code").when(
        F.col("changed_at").isNull(), "missing_change_time"
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null contribution code and change timestamp."""
    return updates.where(
        F.col(CONTRIBUTION_CODE).isNotNull() & F.col("changed_at").isNotNull()
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    values = F.struct(*(column for column in df.columns if column not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_cols)).alias("_last")
    )
    return latest_df.select(*keys, "_last.*").select(*df.columns)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each contribution, which may be a withdrawal."""
    return get_latest_per_key(
        filter_valid_updates(updates), [CONTRIBUTION_CODE], VERSION_ORDER
    )
