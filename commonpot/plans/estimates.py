"""Approximate aggregates using mergeable sketches; shuffle size is independent of project count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonpot.operators.linking import FUND_ID
from commonpot.operators.scaling import broadcast_if_small, checkpoint
from commonpot.operators.selection import filter_not_null
from commonpot.schemas import MONEY_TYPE

# 2^14 registers give a standard error of 0.8%, so 5% is more than six standard errors away.
SKETCH_BITS = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# Doubles preserve cent precision up to this dollar amount.
_EXACT_DOUBLE_LIMIT = 10**13


def estimate_distinct_partners(projects: DataFrame) -> DataFrame:
    """Estimate distinct organizations, projects and cumulative organizations per fund and year."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, SKETCH_BITS)

    group_keys = [FUND_ID, "allocation_year"]
    yearly_sketches = (
        filter_not_null(projects, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("project_rows"),
            build_hll_sketch("organization_name").alias("names"),
            build_hll_sketch("chf_project_code").alias("codes"),
        )
    )
    window = Window.partitionBy(FUND_ID).orderBy("allocation_year")
    return yearly_sketches.select(
        *group_keys,
        "project_rows",
        F.hll_sketch_estimate("names").alias("organizations"),
        F.hll_sketch_estimate("codes").alias("projects"),
        F.hll_sketch_estimate(F.hll_union_agg("names").over(window)).alias(
            "organizations_to_date"
        ),
    )


def estimate_budget_quantiles(projects: DataFrame) -> DataFrame:
    """Compute each fund's budget min, max and approximate quantiles, without interpolation."""
    budgets = filter_not_null(projects, FUND_ID, "budget").select(FUND_ID, "budget")
    budget_double = F.col("budget").cast("double")
    fund_stats = checkpoint(
        budgets.groupBy(FUND_ID).agg(
            F.count("*").alias("budget_count"),
            F.min("budget").alias("min_budget"),
            F.max("budget").alias("max_budget"),
            F.percentile_approx(
                budget_double, list(QUANTILES.values()), RANK_ACCURACY
            ).alias("found"),
        )
    )
    quantiles = {name: F.col("found")[index] for index, name in enumerate(QUANTILES)}
    # The sketch uses doubles, so look up very large budgets again to recover cent precision.
    # Parquet statistics let this scan skip files with no such budgets.
    large_quantiles = (
        budgets.where(
            ~F.col("budget").between(-_EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT)
        )
        .join(broadcast_if_small(fund_stats), FUND_ID)
        .groupBy(FUND_ID)
        .agg(
            *(
                F.min(F.when(budget_double == value, F.col("budget"))).alias(name)
                for name, value in quantiles.items()
            )
        )
    )
    return fund_stats.join(large_quantiles, FUND_ID, "left").select(
        FUND_ID,
        "budget_count",
        "min_budget",
        *(
            F.coalesce(name, value.try_cast(MONEY_TYPE)).alias(name)
            for name, value in quantiles.items()
        ),
        "max_budget",
    )
