"""Fuzzy name matching by edit distance, without materializing all pairs of names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions.hashing import DIGEST_COLUMNS, digest_columns
from commonpot.operators.linking import get_distinct_keys
from commonpot.operators.scaling import BLOCK_SIZE, cross_join_blocks
from commonpot.operators.selection import filter_not_null


def build_one_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges that put distinct strings one edit apart in the same connected component.

    Each string is indexed by itself and by all its single-character deletion variants. A string
    equal to a variant is one deletion away from all others with that variant, and strings that
    produce it by deleting the same position are one substitution apart. Each entry is linked to one
    such neighbor instead of all, which gives the same components with an edge count linear in the
    total string length.

    The number of entries per variant is bounded by its length times the alphabet size, regardless
    of input size. Variants are hashed to 128-bit digests, which keeps the shuffle size linear too.

    Returns:
        A DataFrame with the column named by `node_col` and a `partner` column.
    """
    position = F.col("place")
    variant = F.when(position == 0, F.col(text_col)).otherwise(
        F.overlay(text_col, F.lit(""), position, 1)
    )
    deletion_index = (
        df.withColumn("place", F.explode(F.sequence(F.lit(0), F.length(text_col))))
        .withColumn("remnant", variant)
        .select(node_col, "place", *digest_columns("remnant"))
    )
    exact_match_node = F.min(F.when(position == 0, F.col(node_col))).over(
        Window.partitionBy(*DIGEST_COLUMNS)
    )
    substitution_node = F.min(node_col).over(
        Window.partitionBy(*DIGEST_COLUMNS, "place")
    )
    return (
        deletion_index.withColumn("whole", exact_match_node)
        .select(node_col, F.coalesce("whole", substitution_node).alias("partner"))
        .where(F.col(node_col) != F.col("partner"))
    )


def find_nearest_names(
    names: DataFrame, candidates: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each name's closest candidate by `edit_distance`, breaking ties lexicographically.

    Both inputs must have a single column, and the result keeps their column names. The candidates
    are a reference list such as a gazetteer; if it is empty, the match and distance are null.
    """
    (name_col,), (candidate_col,) = names.columns, candidates.columns
    scored_candidates = F.transform(
        f"block.{candidate_col}",
        lambda candidate: F.struct(
            F.levenshtein(name_col, candidate).alias("edit_distance"),
            candidate.alias(candidate_col),
        ),
    )
    valid_candidates = filter_not_null(candidates, candidate_col)
    return (
        cross_join_blocks(
            get_distinct_keys(names, name_col), valid_candidates, "block", block_size
        )
        .groupBy(name_col)
        .agg(F.min(F.array_min(scored_candidates)).alias("best"))
        .select(name_col, f"best.{candidate_col}", "best.edit_distance")
    )
