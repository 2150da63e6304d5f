"""Cross-site line deduplication (boilerplate removal) using only DataFrame operations.

Raw line frequency is a weak signal: one site may repeat its own slogan on every page. A line is
boilerplate if it appears on many distinct sites. Distinct sites per line are estimated with a
HyperLogLog sketch, which has a fixed size and supports partial aggregation. Exact counts are
computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.llm.frames import (
    Scratch,
    skew_aware_join,
    row_key,
    materialize,
    sanitize_text,
)
from commonpot.operators.scaling import broadcast_if_small

MIN_SITES = 5
SKETCH_BITS = 12

# An estimate is trusted if it lies this many standard errors from the threshold.
_STANDARD_ERROR_MARGIN = 6
_TRIM_CHARS = " \t\r\v\f"


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove every occurrence of lines that appear on at least `min_sites` distinct sites.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines` and `n_removed`. Lines
    are split on line feeds and trimmed for comparison; blank lines are always kept. Null text
    becomes an empty string with zero lines. Rows with a null site do not count toward the
    threshold but are still cleaned. Duplicate rows do not affect site counts and produce
    identical output.
    """
    lines_df = _explode_line_hashes(docs, site_col)
    with Scratch(docs.sparkSession) as scratch:
        boilerplate_df = scratch.store(
            _find_boilerplate_lines(lines_df, min_sites, sketch_bits, scratch)
        )
        removals_df = materialize(
            skew_aware_join(
                lines_df.drop("site"), boilerplate_df, "line", "occurrences"
            )
            .groupBy("row")
            .agg(F.collect_set("position").alias("removed"))
        )
    split_df = docs.select(
        "doc_id", row_key(), F.split(sanitize_text(), "\n").alias("lines")
    )
    removed_positions = F.coalesce("removed", F.array().cast("array<int>"))
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_positions
    )
    line_count = F.when(F.col("lines") == F.array(F.lit("")), 0).otherwise(
        F.size("lines")
    )
    return split_df.join(broadcast_if_small(removals_df), "row", "left").select(
        "doc_id",
        F.array_join(
            F.transform(kept_positions, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        line_count.cast("long").alias("n_lines"),
        F.size(removed_positions).cast("long").alias("n_removed"),
    )


def _explode_line_hashes(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line, with the line represented as a 128-bit hash."""
    exploded_df = docs.select(
        row_key(), F.col(site_col).cast("string").alias("site"), sanitize_text()
    ).select(
        "row", "site", F.posexplode(F.split("text", "\n")).alias("position", "content")
    )
    trimmed = F.btrim("content", F.lit(_TRIM_CHARS))
    line_hash = F.struct(
        F.xxhash64(trimmed).alias("high"), F.xxhash64(F.lit(1), trimmed).alias("low")
    )
    return exploded_df.where(trimmed != "").select(
        "row", "site", "position", line_hash.alias("line")
    )


def _find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int, scratch: Scratch
) -> DataFrame:
    """Return the lines found on at least `min_sites` sites, with their `occurrences` count."""
    margin = 1 + min_sites * _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    # Hash the site first because HLL sketches ignore empty strings.
    site_hash = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    estimates_df = scratch.store(
        lines_df.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(site_hash, sketch_bits)).alias(
                "sites"
            ),
            F.count("*").alias("occurrences"),
        )
        .where(
            (F.col("sites") >= min_sites - margin) & (F.col("occurrences") >= min_sites)
        )
    )
    is_above_margin = F.col("sites") > min_sites + margin
    borderline_df = estimates_df.where(~is_above_margin).drop("sites")
    verified_df = (
        skew_aware_join(
            lines_df.select("line", "site").distinct(),
            borderline_df,
            "line",
            "occurrences",
        )
        .groupBy("line", "occurrences")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return estimates_df.where(is_above_margin).unionByName(verified_df).drop("sites")
