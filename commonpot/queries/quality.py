"""Data quality checks for the loaded country-fund tables."""

from pyspark.sql import DataFrame, SparkSession

from commonpot.jobs import validation
from commonpot.plans import networks, quality
from commonpot.settings import DEFAULT_SCOPE, Scope
from commonpot.sinks.quarantine import QUARANTINE
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness in both feeds, using actual rather than declared schemas."""
    tables = Tables(spark, data_dir)
    feeds = ("fund_projects", "fund_contributions")
    return quality.profile_tables(
        {feed: spark.read.parquet(tables.path(feed)) for feed in feeds}
    )


def contribution_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine contributions that reports would drop, double-count or misstate, with reasons."""
    contributions = Tables(spark, data_dir).contributions
    release = validation.validate_contributions(
        contributions, resolve_output_folder(spark, out_dir)
    )
    return release.table(QUARANTINE).select(
        "contribution_code",
        "donor_name",
        "fiscal_year",
        "pooled_fund_id",
        "pledge_amt",
        "paid_amt",
        "reasons",
    )


def project_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine projects that reports and maps would drop, double-count or misplace.

    Return the quarantined rows with their failure reasons.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    release = validation.validate_projects(tables.projects, tables.boundaries, folder)
    return release.table(QUARANTINE).select(
        "chf_project_code", "allocation_year", "pooled_fund_id", "budget", "reasons"
    )


def repeated_project_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate project codes and the excess budget that the duplicates add."""
    return quality.find_duplicate_project_codes(Tables(spark, data_dir).projects)


def donor_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical donor name variants and the amounts recorded under each."""
    return quality.find_donor_name_variants(Tables(spark, data_dir).contributions)


def fund_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fund name variant with its country, map names, regional flag and slice label."""
    tables = Tables(spark, data_dir)
    return quality.fund_names(tables.contributions, tables.projects, tables.aliases)


def fund_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fund IDs by shared names to identify renamed and renumbered funds."""
    tables = Tables(spark, data_dir)
    return networks.fund_identity_groups(tables.contributions, tables.projects)


def link_method_gap(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report the projects gained or lost by joining on fund name instead of fund ID."""
    tables = Tables(spark, data_dir)
    return quality.link_method_gap(tables.projects, tables.contributions, scope.donor)
