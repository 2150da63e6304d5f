"""Row filters by donor, year and non-null keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.functions.text import strip
from commonpot.settings import Scope


def is_donor(column: str, donor: str) -> Column:
    """Match a donor name case-sensitively, ignoring surrounding whitespace.

    The `contains` predicate is redundant, but unlike `strip` it is pushed down to the Parquet scan.
    """
    return F.col(column).contains(donor) & (strip(column) == donor)


def filter_donor_all_years(contributions: DataFrame, donor: str) -> DataFrame:
    """Return the donor's country-fund contributions for all years."""
    return contributions.where(is_donor("donor_name", donor))


def filter_donor_year(contributions: DataFrame, scope: Scope) -> DataFrame:
    """Return the donor's country-fund contributions for the report year."""
    return filter_donor_all_years(
        contributions.where(F.col("fiscal_year") == scope.year), scope.donor
    )


def is_global_donor_row(scope: Scope) -> Column:
    """Match the donor's global-fund contributions for the report year."""
    return (F.col("contribution_year") == scope.year) & is_donor(
        "donor", scope.global_donor
    )


def filter_global_donor_year(contributions: DataFrame, scope: Scope) -> DataFrame:
    """Return the donor's global-fund contributions for the report year."""
    return contributions.where(is_global_donor_row(scope))


def filter_allocation_year(projects: DataFrame, year: int) -> DataFrame:
    """Return the country-fund projects allocated in the given year."""
    return projects.where(F.col("allocation_year") == year)


def filter_feed_year(df: DataFrame, year: int) -> DataFrame:
    """Return the global-fund projects or files from the given year's feed."""
    return df.where(F.col("feed_year") == year)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this allows predicate pushdown."""
    for column in columns:
        df = df.where(F.col(column).isNotNull())
    return df


def with_donor(contributions: DataFrame) -> DataFrame:
    """Add `donor`, the donor name with surrounding whitespace removed."""
    return contributions.withColumn("donor", strip("donor_name"))
