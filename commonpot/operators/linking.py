"""Link projects to a donor through the funds that the donor contributed to.

The joins only check that a contribution exists, so duplicates never fan out project rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.operators.scaling import prepare_lookup
from commonpot.operators.selection import (
    filter_donor_year,
    filter_not_null,
    filter_allocation_year,
)
from commonpot.settings import Scope

# The id is the reliable join key; regional funds often have a different name in the project feed.
FUND_ID = "pooled_fund_id"
FUND_NAME = "pooled_fund_name"


def get_distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of `keys`, excluding any that contain a null."""
    return filter_not_null(df, *keys).select(*keys).distinct()


def get_supported_funds(
    contributions: DataFrame, scope: Scope, join_key: str = FUND_ID
) -> DataFrame:
    """Return the ids or raw names of funds with a contribution for the scope's donor and year."""
    return get_distinct_keys(filter_donor_year(contributions, scope), join_key)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join `df` on all columns of `keys_df`; null keys never match."""
    return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)


def get_linked_projects(
    projects: DataFrame, contributions: DataFrame, scope: Scope, join_key: str = FUND_ID
) -> DataFrame:
    """Return the report year's projects in the funds that the donor supported."""
    funds = prepare_lookup(get_supported_funds(contributions, scope, join_key))
    return semi_join(filter_allocation_year(projects, scope.year), funds)


def with_match_flag(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether the row's keys exist in `other_df`; null keys never match."""
    lookup = prepare_lookup(get_distinct_keys(other_df, *keys)).withColumn(
        flag_col, F.lit(True)
    )
    return (
        df.join(lookup, list(keys), "left")
        .select(*df.columns, flag_col)
        .fillna(False, [flag_col])
    )
