"""Skew-resistant exact deduplication using only DataFrame operations.

Duplicates are aggregated in three stages: within each input partition, within each salted group of
a digest, and across those groups. The full text is part of the grouping key at every stage, so a
hash collision never merges different documents. However many duplicates a text has, a task receives
at most one of them per input partition or per salt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.llm.frames import skew_aware_join, materialize
from commonpot.operators.scaling import broadcast_if_small

NUM_SALTS = 256


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def find_duplicate_groups(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group rows by identical text and mark the row with the largest id as the one to keep.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `digest`. Null and
    empty texts form one group. Null ids sort lowest. Identical rows each count toward `group_size`
    and get the same result.
    """
    hashed_df = docs.select(
        "doc_id",
        _text_or_empty().alias("text"),
        digest(_text_or_empty()).alias("digest"),
    )
    aggregated_df = _aggregate_with_salt(
        hashed_df.withColumnRenamed("doc_id", "keep_id").withColumn(
            "group_size", F.lit(1)
        ),
        salts,
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    groups_df = materialize(aggregated_df.drop("text"))

    # A digest verified to map to a single text is safe to use as the join key on its own.
    collisions_df = (
        groups_df.groupBy("digest").count().where(F.col("count") > 1).select("digest")
    )
    if collisions_df.isEmpty():
        members_df = skew_aware_join(
            hashed_df.drop("text"), groups_df, "digest", "group_size"
        )
    else:
        members_df = _join_rows_to_groups(
            hashed_df, aggregated_df, broadcast_if_small(materialize(collisions_df))
        )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Deduplicate to exactly one row per text, keeping the largest id and all columns.

    Null and empty texts form one group, and the retained row keeps its original text value. Ties on
    the id are broken by the other columns.
    """
    payload = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), ""))
    hashed_df = docs.select(
        _text_or_empty().alias("text"),
        digest(_text_or_empty()).alias("digest"),
        payload.alias("details"),
    )
    sort_key = F.struct(F.col("details.doc_id"), F.to_json("details"))
    deduplicated_df = _aggregate_with_salt(
        hashed_df, salts, F.max_by("details", sort_key).alias("details")
    )
    restored_row = F.col("details").withField("text", F.concat("details.text", "text"))
    return deduplicated_df.select(restored_row.alias("document")).select("document.*")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _aggregate_with_salt(df: DataFrame, salts: int, *agg_exprs: Column) -> DataFrame:
    """Run a salted two-phase aggregation by text. `agg_exprs` are reapplied to their own output.

    All rows in a partition get the same salt, so Spark's partial aggregation before the first
    shuffle removes every duplicate within that partition.
    """
    salt = F.pmod(F.spark_partition_id(), F.lit(salts))
    partial_df = (
        df.withColumn("salt", salt).groupBy("digest", "salt", "text").agg(*agg_exprs)
    )
    return partial_df.groupBy("digest", "text").agg(*agg_exprs)


def _join_rows_to_groups(
    hashed_df: DataFrame, groups_df: DataFrame, collisions_df: DataFrame
) -> DataFrame:
    """Join rows to their groups on digest, adding the text to the join key where digests collide."""
    flagged_df = collisions_df.withColumn("ambiguous", F.lit(True))
    join_key = F.struct(
        "digest", F.when(F.col("ambiguous"), F.col("text")).alias("text")
    )

    def add_join_key(df: DataFrame) -> DataFrame:
        joined_df = df.join(flagged_df, "digest", "left")
        return joined_df.withColumn("identity", join_key).drop("text", "ambiguous")

    groups_df = materialize(add_join_key(groups_df).drop("digest"))
    return skew_aware_join(add_join_key(hashed_df), groups_df, "identity", "group_size")
