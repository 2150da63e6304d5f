"""Queries on the global fund's contributions and approvals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonpot.operators.instalments import flatten
from commonpot.operators.selection import filter_feed_year
from commonpot.plans import global_fund
from commonpot.settings import DEFAULT_SCOPE, Scope
from commonpot.sources.tables import Tables


def flatten_global_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one balance per contribution from the first value of each instalment array."""
    return global_fund.compute_balances(
        flatten(Tables(spark, data_dir).global_contributions)
    )


def global_donor_metrics(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the donor's pledged, committed, paid, written-off and outstanding amounts."""
    return global_fund.compute_donor_metrics(
        flatten(Tables(spark, data_dir).global_contributions), scope
    )


def global_validation_checks(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute thirteen validation metrics to review before using the year's global-fund report."""
    tables = Tables(spark, data_dir)
    contributions = tables.global_contributions.where(
        F.col("contribution_year") == scope.year
    )
    projects = filter_feed_year(tables.global_projects, scope.year)
    return global_fund.compute_validation_metrics(
        flatten(contributions), projects, scope
    )


def global_approval_summaries(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the year's approvals by country, agency, sector and funding window in one table."""
    return global_fund.build_approval_summaries(
        _load_global_projects(spark, data_dir, scope)
    )


def approved_by_country(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the year's global-fund approvals by country, largest first."""
    return global_fund.aggregate_approvals_by(
        _load_global_projects(spark, data_dir, scope), "country"
    )


def approved_by_agency(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the year's global-fund approvals by agency name and short name, largest first."""
    return global_fund.aggregate_approvals_by(
        _load_global_projects(spark, data_dir, scope), "agency"
    )


def approved_by_sector(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the year's global-fund approvals by sector, largest first."""
    return global_fund.aggregate_approvals_by(
        _load_global_projects(spark, data_dir, scope), "sector"
    )


def approved_by_window(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the year's global-fund approvals by funding window, largest first."""
    return global_fund.aggregate_approvals_by(
        _load_global_projects(spark, data_dir, scope), "window"
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each approval summary with the grand total, reporting missing-key exclusions."""
    return global_fund.summary_reconciliation(Tables(spark, data_dir).global_projects)


def first_instalment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts that flattened balances omit by ignoring later instalments."""
    return global_fund.first_instalment_gap(
        Tables(spark, data_dir).global_contributions
    )


def global_instalment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pledge, commitment, receipt and write-off, with running totals."""
    return global_fund.build_instalment_ledger(
        Tables(spark, data_dir).global_contributions
    )


def _load_global_projects(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    return filter_feed_year(Tables(spark, data_dir).global_projects, scope.year)
