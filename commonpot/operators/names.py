"""Normalize raw fund names to country and map names using alias lookup tables.

Plans call these after grouping by the raw name where possible, so the regexes run once per distinct
name instead of once per record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.functions.text import before_parenthesis, drop_parentheticals, strip


def with_canonical_name(
    df: DataFrame, output_col: str, lookup_key: Column, aliases: DataFrame, kind: str
) -> DataFrame:
    """Set `output_col` to the canonical name for `lookup_key`, falling back to the key itself.

    Only aliases of the given `kind` are used, and each alias must be unique within its kind.
    Lookups match the whole value and are not recursive.
    """
    lookup = aliases.where(F.col("alias_kind") == kind).select(
        F.col("alias_name").alias("_spelling"), F.col("canonical").alias("_canonical")
    )
    return (
        df.withColumn("_spelling", lookup_key)
        .join(lookup, "_spelling", "left")
        .withColumn(output_col, F.coalesce("_canonical", "_spelling"))
        .drop("_spelling", "_canonical")
    )


def with_country(
    df: DataFrame, aliases: DataFrame, name_col: str = "pooled_fund_name"
) -> DataFrame:
    """Add the canonical `country`, after removing parentheticals and trimming whitespace.

    A null name becomes an empty string.
    """
    normalized = with_canonical_name(
        df, "country", strip(drop_parentheticals(name_col)), aliases, "country"
    )
    return normalized.withColumn("country", F.coalesce("country", F.lit("")))


def with_base_country(
    df: DataFrame, aliases: DataFrame, name_col: str, output_col: str
) -> DataFrame:
    """Add the country named before the first parenthesis: `A (x) B` gives `A`, not `A B`."""
    return with_canonical_name(
        df, output_col, strip(before_parenthesis(name_col)), aliases, "country"
    )


def with_map_name(
    df: DataFrame, aliases: DataFrame, name_col: str, output_col: str, *, kind: str
) -> DataFrame:
    """Add a fund's name for the `choropleth` or `boundary` map. Whitespace is not trimmed."""
    return with_canonical_name(
        df, output_col, drop_parentheticals(name_col), aliases, kind
    )
