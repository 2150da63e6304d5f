"""Queries on country-fund projects and their implementing organizations."""

from pyspark.sql import DataFrame, SparkSession

from commonpot.operators.linking import FUND_NAME, get_linked_projects
from commonpot.plans import estimates, networks, projects
from commonpot.settings import DEFAULT_SCOPE, Scope
from commonpot.sinks.releases import publish_table
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder

CHART_TABLE = "chart"


def headline_totals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the donor's funding totals with fund, project, partner and country counts."""
    tables = Tables(spark, data_dir)
    return projects.headline_totals(
        tables.contributions, tables.projects, tables.aliases, scope
    )


def supported_projects(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish dot plot data for the year's projects in supported funds, linked by fund name."""
    tables = Tables(spark, data_dir)
    linked_projects = get_linked_projects(
        tables.projects, tables.contributions, scope, FUND_NAME
    )
    chart_df = projects.list_projects(linked_projects)
    return publish_table(
        chart_df, resolve_output_folder(spark, out_dir), CHART_TABLE
    ).table(CHART_TABLE)


def top_organizations(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the top 20 organizations by budget in supported funds, linked by fund name."""
    tables = Tables(spark, data_dir)
    linked_projects = get_linked_projects(
        tables.projects, tables.contributions, scope, FUND_NAME
    )
    chart_df = projects.get_top_organizations(linked_projects)
    return publish_table(
        chart_df, resolve_output_folder(spark, out_dir), CHART_TABLE
    ).table(CHART_TABLE)


def organization_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate project budgets by organization for supported funds, linked by fund name."""
    tables = Tables(spark, data_dir)
    linked_projects = get_linked_projects(
        tables.projects, tables.contributions, scope, FUND_NAME
    )
    return projects.aggregate_by_organization(linked_projects)


def top_organization_clusters(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    link: str = FUND_NAME,
) -> DataFrame:
    """Return the `top_organizations` ranking with spelling variants merged.

    `link` selects the join key for funds and defaults to the fund name.
    """
    tables = Tables(spark, data_dir)
    linked_projects = get_linked_projects(
        tables.projects, tables.contributions, scope, link
    )
    clusters = networks.cluster_organizations(tables.projects)
    return projects.top_organization_clusters(linked_projects, clusters)


def top_organizations_per_fund_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 organizations per fund and year, with their budget shares."""
    return projects.top_organizations_per_fund_year(Tables(spark, data_dir).projects)


def projects_per_fund(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the project count and the total and mean budget for each supported fund."""
    tables = Tables(spark, data_dir)
    return projects.projects_per_fund(tables.projects, tables.contributions, scope)


def organization_type_breakdown(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate supported funds' budgets by organization type, with subtotals."""
    tables = Tables(spark, data_dir)
    linked_projects = get_linked_projects(tables.projects, tables.contributions, scope)
    return projects.organization_type_breakdown(linked_projects)


def activities_by_sector(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate supported funds' projects and targeted beneficiaries by sector."""
    tables = Tables(spark, data_dir)
    linked_projects = get_linked_projects(tables.projects, tables.contributions, scope)
    return projects.activities_by_sector(linked_projects)


def active_projects_by_month(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count active, starting and ending projects per fund and month of the report year."""
    return projects.count_active_projects_by_month(
        Tables(spark, data_dir).projects, scope.year
    )


def approval_lag_after_payment(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each project's approval lag in days since the donor's latest payment to its fund."""
    tables = Tables(spark, data_dir)
    return projects.compute_approval_lag(
        tables.projects, tables.contributions, scope.donor
    )


def organization_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization name with its canonical spelling and its cluster's total budget."""
    return networks.cluster_organizations(Tables(spark, data_dir).projects)


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of organizations and projects per fund and year."""
    return estimates.estimate_distinct_partners(Tables(spark, data_dir).projects)


def approx_budget_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and approximate quantiles of project budgets per fund."""
    return estimates.estimate_budget_quantiles(Tables(spark, data_dir).projects)
