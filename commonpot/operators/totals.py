"""Shared report aggregations and helpers for combining totals across feeds."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.functions.money import total
from commonpot.operators.selection import filter_not_null


def funding_aggs() -> list[Column]:
    """Return aggregate expressions for `pledged`, `paid` and `contribution_rows` (non-null codes)."""
    return [
        total("pledge_amt").alias("pledged"),
        total("paid_amt").alias("paid"),
        F.count("contribution_code").alias("contribution_rows"),
    ]


def project_aggs(budget_alias: str = "project_budget") -> list[Column]:
    """Return aggregate expressions for `project_count` (non-null codes) and the total budget."""
    return [
        F.count("chf_project_code").alias("project_count"),
        total("budget").alias(budget_alias),
    ]


def aggregate_funding(contributions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate contributions by key, excluding rows with a null in any key column."""
    return filter_not_null(contributions, *keys).groupBy(*keys).agg(*funding_aggs())


def reconcile_totals(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two aggregates on `keys`, filling missing measures with 0."""
    measures = [column for column in left.columns + right.columns if column not in keys]
    return left.join(right, list(keys), "full").fillna(0, measures)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different columns into a single row."""
    union_df = union_by_name(*aggregates)
    return union_df.agg(*(F.max(column).alias(column) for column in union_df.columns))
