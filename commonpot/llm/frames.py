"""Shared DataFrame helpers for text sanitization, materialization and skew-aware joins."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonpot.llm.words import BLOCK_BYTES, iter_text_blocks
from commonpot.operators.scaling import broadcast_if_small, limit_arrow_batches
from commonpot.storage import resolve_output_folder

# Replaces a null ID where nulls are not supported.
NULL_ID_SENTINEL = -(2**63)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Any key outside the 50,000 most frequent accounts for less than 1/50,000 of the rows.
_MAX_SALTED_KEYS = 50_000
_ROWS_PER_SALT = 250


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, sanitized `text` and `extra_cols` to avoid column name collisions."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text(), *extra_cols
    )


def drop_by_text(
    docs: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows whose text matches `predicate`, preserving all columns.

    The predicate receives blocks of complete texts and runs as a map-side filter. The corpus is
    scanned once and never shuffled, regardless of how many rows are dropped.
    """

    @F.arrow_udf("boolean")
    def is_rejected(column: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": column})], block_bytes)
        masks = [predicate(block["text"]) for block in blocks]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    limit_arrow_batches(docs.sparkSession)
    return docs.where(~is_rejected(sanitize_text()))


def row_key() -> Column:
    """Build a composite key of ID and text hash to distinguish rows with null or duplicate IDs."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(
        doc_id.alias("id"), F.xxhash64(sanitize_text()).alias("text_hash")
    ).alias("row")


def drop_by_row_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop documents whose `row_key` is in `keys_to_drop.row`, preserving all columns."""
    distinct_keys = broadcast_if_small(
        materialize(keys_to_drop.select("row").distinct())
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("document"))
    return keyed_docs.join(distinct_keys, "row", "left_anti").select("document.*")


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to Parquet in shared storage, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    folder = resolve_output_folder(spark, folder)
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        # Small row groups and read batches keep memory usage low even with megabyte-sized rows.
        options = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}
        df.write.options(**options).parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def min_shuffle_partitions(
    spark: SparkSession, min_count: int
) -> AbstractContextManager[None]:
    """Use at least `min_count` shuffle partitions within a `with` block.

    Scaling the count with the input keeps the data per task stable regardless of the session
    setting. Adaptive query execution still coalesces small partitions.
    """
    current_count = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    return _override_conf(
        spark, _SHUFFLE_PARTITIONS_CONF, str(max(min_count, current_count))
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


class Scratch:
    """Context manager that stores temporary tables in a new folder and deletes it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext
        self._folder = resolve_output_folder(spark)
        self._tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary table that is readable until the context exits."""
        self._tables += 1
        return materialize(df, f"{self._folder}/{self._tables}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        path = self._context._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._context._jsc.hadoopConfiguration()).delete(path, True)


def skew_aware_join(
    df: DataFrame,
    key_counts: DataFrame,
    join_key: str,
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a materialized table whose `count_col` holds the row count per key in `df`.

    The table is broadcast if it is small enough. Otherwise, hot keys are salted in `df` and
    replicated in `key_counts` in proportion to their row count.
    """
    if (broadcast_counts := broadcast_if_small(key_counts)) is not key_counts:
        return df.join(broadcast_counts, join_key, how)
    num_partitions = int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF))
    salts_per_key = F.least(
        F.ceil(F.col(count_col) / _ROWS_PER_SALT), F.lit(num_partitions)
    )
    hot_keys = F.broadcast(
        key_counts.where(F.col(count_col) > _ROWS_PER_SALT)
        .orderBy(F.desc(count_col), join_key)
        .limit(_MAX_SALTED_KEYS)
        .groupBy(join_key)
        .agg(F.max(salts_per_key).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, join_key, "left").select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), num_salts).alias("_salt")
    )
    replicated_counts = key_counts.join(hot_keys, join_key, "left").select(
        *key_counts.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return salted_df.join(replicated_counts, [join_key, "_salt"], how).drop("_salt")
