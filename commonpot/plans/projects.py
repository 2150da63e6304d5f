"""Aggregations of approved projects by fund, organization, sector and month.

Parameters named `linked_projects` take the result of `operators.linking.get_linked_projects`.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions.money import sum_counts, ratio, total
from commonpot.operators.layout import over_all_rows, with_row_number
from commonpot.operators.linking import (
    FUND_ID,
    FUND_NAME,
    semi_join,
    get_supported_funds,
)
from commonpot.operators.names import with_country
from commonpot.operators.scaling import broadcast_if_small, checkpoint
from commonpot.operators.selection import (
    filter_donor_all_years,
    filter_donor_year,
    filter_not_null,
    filter_allocation_year,
)
from commonpot.operators.sequences import as_of_join
from commonpot.operators.totals import (
    funding_aggs,
    combine_single_row_aggregates,
    project_aggs,
)
from commonpot.settings import Scope

TOP_N = 20
UNKNOWN = "Unknown"

_ORGANIZATION_KEYS = ["organization_name", "organization_type"]


def list_projects(linked_projects: DataFrame) -> DataFrame:
    """Select the project columns shown in the dot plot."""
    return linked_projects.select(
        FUND_NAME, *_ORGANIZATION_KEYS, "project_title", "budget", "project_status"
    )


def aggregate_by_organization(linked_projects: DataFrame) -> DataFrame:
    """Aggregate projects by organization name and type, excluding rows where either is null."""
    return (
        filter_not_null(linked_projects, *_ORGANIZATION_KEYS)
        .groupBy(*_ORGANIZATION_KEYS)
        .agg(*project_aggs("total_budget"))
        .select(*_ORGANIZATION_KEYS, "total_budget", "project_count")
    )


def get_top_organizations(linked_projects: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top organizations by total project budget. Name variants are not merged."""
    sort_cols = [F.desc("total_budget"), *_ORGANIZATION_KEYS]
    return with_row_number(
        aggregate_by_organization(linked_projects).orderBy(*sort_cols).limit(count),
        *sort_cols,
    )


def top_organization_clusters(
    linked_projects: DataFrame, clusters: DataFrame, count: int = TOP_N
) -> DataFrame:
    """Return the top name clusters from `networks.cluster_organizations` by total budget."""
    sort_cols = [F.desc("total_budget"), "cluster_name"]
    cluster_totals = (
        linked_projects.groupBy("organization_name")
        .agg(*project_aggs())
        .join(clusters, "organization_name")
        .groupBy("cluster_name")
        .agg(
            F.count("*").alias("spellings"),
            total("project_budget").alias("total_budget"),
            sum_counts("project_count").alias("project_count"),
        )
    )
    return with_row_number(cluster_totals.orderBy(*sort_cols).limit(count), *sort_cols)


def top_organizations_per_fund_year(
    projects: DataFrame, count: int = TOP_N
) -> DataFrame:
    """Return the top organizations per fund and year, with their share of the fund's budget.

    Grouping sets compute the organization and fund totals in one scan, and the fund total sorts
    first in each window. Spark applies the rank filter in every task before the shuffle, so no
    single task receives all of a large fund's organizations.
    """
    partition_keys = [FUND_ID, "allocation_year"]
    group_keys = partition_keys + _ORGANIZATION_KEYS
    totals = (
        filter_not_null(projects, *group_keys)
        .groupingSets([group_keys, partition_keys], *group_keys)
        .agg(
            *project_aggs("total_budget"),
            F.grouping("organization_name").alias("is_total"),
        )
    )
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("is_total"), F.desc("total_budget"), *_ORGANIZATION_KEYS
    )
    return (
        totals.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= count + 1)
        .withColumn("fund_budget", F.first("total_budget").over(rank_window))
        .where(F.col("is_total") == 0)
        .select(
            *partition_keys,
            (F.col("place") - 1).alias("row_no"),
            *_ORGANIZATION_KEYS,
            "total_budget",
            "project_count",
            ratio("total_budget", "fund_budget").alias("budget_share"),
        )
    )


def projects_per_fund(
    projects: DataFrame, contributions: DataFrame, scope: Scope
) -> DataFrame:
    """Count the report year's projects per supported fund, including funds with no projects."""
    project_totals = (
        filter_allocation_year(projects, scope.year)
        .groupBy(FUND_ID, FUND_NAME)
        .agg(*project_aggs(), F.count("budget").alias("budgeted"))
    )
    return (
        get_supported_funds(contributions, scope)
        .join(project_totals, FUND_ID, "left")
        .groupBy(FUND_ID)
        .agg(
            F.min(FUND_NAME).alias("fund_name"),
            sum_counts("project_count").alias("project_count"),
            total("project_budget").alias("total_budget"),
            ratio(F.sum("project_budget"), F.sum("budgeted")).alias("average_budget"),
        )
    )


def headline_totals(
    contributions: DataFrame, projects: DataFrame, aliases: DataFrame, scope: Scope
) -> DataFrame:
    """Return the report's headline metrics as a single row. All counts are exact."""
    funds = checkpoint(
        filter_donor_year(contributions, scope).groupBy(FUND_ID).agg(*funding_aggs())
    )
    funding_totals = funds.agg(
        total("pledged").alias("pledged"),
        total("paid").alias("paid"),
        F.count(FUND_ID).alias("funds_supported"),
    )
    organization_totals = (
        semi_join(
            filter_allocation_year(projects, scope.year),
            broadcast_if_small(funds.select(FUND_ID)),
        )
        .groupBy(FUND_NAME, "organization_name")
        .agg(*project_aggs())
    )
    project_totals = with_country(organization_totals, aliases).agg(
        sum_counts("project_count").alias("project_count"),
        total("project_budget").alias("project_budget"),
        F.count_distinct("organization_name").alias("organization_count"),
        F.count_distinct(F.nullif("country", F.lit(""))).alias("country_count"),
    )
    return combine_single_row_aggregates(funding_totals, project_totals)


def organization_type_breakdown(linked_projects: DataFrame) -> DataFrame:
    """Aggregate budgets by organization type, per fund and overall, with subtotals.

    `budget_share` is relative to the fund total at grain `fund_type`, otherwise to the grand total.
    """
    type_col = "organization_type"
    organization_totals = linked_projects.groupBy(
        FUND_ID,
        F.coalesce(type_col, F.lit(UNKNOWN)).alias(type_col),
        "organization_name",
    ).agg(*project_aggs())
    grain = F.lit(["fund_type", "fund", "type", "total"])[F.grouping_id().cast("int")]
    cube = organization_totals.cube(FUND_ID, type_col).agg(
        grain.alias("grain"),
        sum_counts("project_count").alias("project_count"),
        F.count_distinct("organization_name").alias("organization_count"),
        total("project_budget").alias("total_budget"),
    )
    fund_budget = F.max(F.when(F.col("grain") == "fund", F.col("total_budget")))
    overall_budget = F.max(F.when(F.col("grain") == "total", F.col("total_budget")))
    share_denominator = F.when(
        F.col("grain") == "fund_type", fund_budget.over(Window.partitionBy(FUND_ID))
    ).otherwise(F.col("overall_budget"))
    return cube.withColumn("overall_budget", over_all_rows(overall_budget)).select(
        "grain",
        FUND_ID,
        type_col,
        "project_count",
        "organization_count",
        "total_budget",
        ratio("total_budget", share_denominator).alias("budget_share"),
    )


def activities_by_sector(linked_projects: DataFrame) -> DataFrame:
    """Aggregate projects and their targeted beneficiaries by fund and sector.

    `budget_per_beneficiary` uses only projects with a budget and a positive beneficiary count.
    """
    budget = F.col("budget")
    beneficiaries = F.col("beneficiaries")
    title = F.col("project_title")
    has_cost_data = budget.isNotNull() & (beneficiaries > 0)
    budget_sort_key = F.when(
        budget.isNotNull() & title.isNotNull(), F.struct(-budget, title)
    )
    sector = F.coalesce("sector_name", F.lit(UNKNOWN)).alias("sector_name")
    return linked_projects.groupBy(FUND_ID, sector).agg(
        *project_aggs("total_budget"),
        sum_counts(beneficiaries).alias("beneficiaries"),
        ratio(
            F.sum(F.when(has_cost_data, budget)),
            F.sum(F.when(has_cost_data, beneficiaries)),
        ).alias("budget_per_beneficiary"),
        F.min(budget_sort_key)["project_title"].alias("largest_project"),
    )


def count_active_projects_by_month(projects: DataFrame, year: int) -> DataFrame:
    """Count each fund's active projects in each month of `year`, regardless of approval date.

    Projects are pre-aggregated by start and end month, so only the aggregated rows are exploded
    into one row per active month.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    is_active_in_year = (
        (start <= end) & (start <= date(year, 12, 31)) & (end >= date(year, 1, 1))
    )
    interval_totals = (
        filter_not_null(projects, FUND_ID)
        .where(is_active_in_year)
        .groupBy(
            FUND_ID,
            F.trunc(start, "month").alias("first"),
            F.trunc(end, "month").alias("last"),
        )
        .agg(F.count("*").alias("projects"), total("budget").alias("budget"))
    )
    active_months = F.filter(
        F.lit([date(year, month, 1) for month in range(1, 13)]),
        lambda month: month.between(F.col("first"), F.col("last")),
    )
    month = F.col("month_start")
    project_count = F.col("projects")
    return (
        interval_totals.withColumn("month_start", F.explode(active_months))
        .groupBy(FUND_ID, "month_start")
        .agg(
            sum_counts(project_count).alias("active_projects"),
            total("budget").alias("active_budget"),
            sum_counts(F.when(F.col("first") == month, project_count)).alias(
                "starting_projects"
            ),
            sum_counts(F.when(F.col("last") == month, project_count)).alias(
                "ending_projects"
            ),
        )
    )


def compute_approval_lag(
    projects: DataFrame, contributions: DataFrame, donor: str
) -> DataFrame:
    """Compute the days since the donor's latest payment to the fund, as of each project's approval.

    This measures timing only; it does not imply that the payment financed the project.
    """
    payments = (
        filter_donor_all_years(contributions, donor)
        .where(F.col("paid_amt") > 0)
        .groupBy(FUND_ID, F.col("paid_date").alias("last_paid_date"))
        .agg(total("paid_amt").alias("last_paid_amt"))
    )
    approvals = projects.select("chf_project_code", FUND_ID, "approval_date")
    lag_days = F.datediff(
        F.col("approval_date").cast("date"), F.col("last_paid_date").cast("date")
    )
    joined = as_of_join(approvals, payments, FUND_ID, "approval_date", "last_paid_date")
    return joined.withColumn("lag_days", lag_days)
