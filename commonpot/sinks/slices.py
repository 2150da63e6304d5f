"""Write tables partitioned by fund or country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from commonpot.operators.selection import filter_not_null
from commonpot.sinks.releases import DraftRelease

SLICE_COLUMN = "slice"


def write_slices(draft: DraftRelease, name: str, df: DataFrame, key: str) -> DataFrame:
    """Write one partition per non-null `key` value, and return the rows as read back from storage.

    Rebalancing lets Spark split a large slice across many tasks and files, and write a small one
    as a single file. The output keeps the key and adds `slice`, the partition's folder name.
    """
    is_string = isinstance(df.schema[key].dataType, StringType)
    partition_value = (
        _partition_folder_name(key) if is_string else F.col(key).cast("string")
    )
    sliced_df = (
        filter_not_null(df, key)
        .hint("rebalance", key)
        .withColumn(SLICE_COLUMN, partition_value)
    )
    return draft.write(name, sliced_df, partition_by=[SLICE_COLUMN])


def _partition_folder_name(key: str) -> Column:
    """Build a readable, filesystem-safe folder name from a sanitized prefix and an MD5 hash.

    Raw values are unsafe because they may be empty, too long, or differ only in case.
    """
    prefix = F.substring(F.regexp_replace(key, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.concat_ws("-", prefix, F.md5(key))
