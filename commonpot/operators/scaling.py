"""Size-dependent operators for checkpointing, broadcasting and repartitioning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from commonpot.storage import resolve_output_folder, get_shared_folder

BROADCAST_LIMIT_SETTING = "spark.commonpot.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 32

BLOCK_SIZE = 10_000

_ARROW_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back. Use this for iterative state.

    A regular checkpoint inherits its plan's size estimate. Joins multiply these estimates,
    so after a dozen iterations they have millions of digits and query planning stalls.
    """
    path = resolve_output_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's estimated size is within the limit.

    Above the limit the join shuffles, and adaptive query execution handles skewed keys.
    """
    limit = materialized_df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in materialized_df.schema),
        F.lit(_ROW_OVERHEAD_BYTES),
    )
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized_df) if total_bytes <= int(limit) else materialized_df
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's in-memory size: an eight-byte slot plus any variable-length data."""
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return 8 + F.zeroifnull(F.octet_length(F.to_json(field.name)))
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    return F.lit(8)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a derived lookup table and broadcast it if it is small enough.

    Use this before joining to a large, possibly skewed table. Spark cannot predict how small an
    aggregate is, so it would start shuffling the large side before finding out. It also cannot
    apply skew join optimization while the other side is an aggregate on the join key.
    Materializing the lookup first solves both problems.
    """
    return broadcast_if_small(checkpoint(df))


def cross_join_blocks(
    df: DataFrame, lookup_df: DataFrame, output_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cross join to a manually maintained lookup table in blocks, for non-equi matching.

    The lookup is counted and packed into arrays of about `block_size` entries, usually a single
    array. Each input row is repeated once per array, so memory stays bounded regardless of the
    lookup's size. If the lookup is empty, `output_col` is null.
    """
    block_count = lookup_df.count() // block_size + 1
    block_id = F.pmod(F.hash(*lookup_df.columns), F.lit(block_count)).alias("_block")
    blocks = lookup_df.groupBy(block_id).agg(
        F.collect_list(F.struct(*lookup_df.columns)).alias(output_col)
    )
    replicated_df = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    return replicated_df.join(blocks, "_block", "left").drop("_block")


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Spark divides a small input into one split per core, but each Parquet row group is read by a
    single split, which may leave the others empty. A large input has several splits per core and
    is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= 2 * parallelism
        else df.repartition(parallelism)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit.

    By default a batch holds up to 10,000 strings or 64 MB, with several copies kept off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_LIMIT_SETTING, "4m")
