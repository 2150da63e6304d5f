"""Flatten the instalment arrays of stored global-fund contributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot import schemas
from commonpot.functions.money import outstanding

# Maps each array column to the prefix of its flattened columns.
_PREFIXES = {
    "pledges": "pledge",
    "commitments": "commitment",
    "receipts": "received",
    "writeoffs": "writeoff",
}
_SUFFIXES = {"entry_date": "date", "currency": "currency", "amount_usd": "amount_usd"}


def first_non_null(values: Column) -> Column:
    """Return the first non-null element of an array."""
    return F.get(F.array_compact(values), 0)


def flatten(nested_df: DataFrame) -> DataFrame:
    """Flatten nested contributions into the 28 columns produced by the XML load.

    Each field takes its first non-null value in array order, so a date and an amount may come from
    different instalments. Later instalments are ignored, not summed.
    """
    flattened_cols = (
        first_non_null(F.col(array_col)[field]).alias(f"{prefix}_{_SUFFIXES[field]}")
        for array_col, prefix in _PREFIXES.items()
        for field in nested_df.schema[array_col].dataType.elementType.fieldNames()
    )
    return with_outstanding(
        nested_df.select(*schemas.GLOBAL_CONTRIBUTION_SCALARS, *flattened_cols)
    )


def with_outstanding(flat_df: DataFrame) -> DataFrame:
    """Add `outstanding_amount_usd`: the amount pledged but neither received nor written off."""
    return flat_df.withColumn(
        "outstanding_amount_usd",
        outstanding("pledge_amount_usd", "received_amount_usd", "writeoff_amount_usd"),
    )
