"""Streaming queries that process all available table data and return their persisted results.

When rerun with the same `out_dir`, a query processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from commonpot.jobs import maintenance
from commonpot.settings import DEFAULT_SCOPE, Scope
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder
from commonpot.streaming import feeds, linking, totals, versions


def stream_donor_fund_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate contributions by donor, year and fund."""
    contributions = Tables(spark, data_dir).stream("fund_contributions")
    job = totals.build_donor_fund_totals_job(
        contributions, resolve_output_folder(spark, out_dir)
    )
    return job.catch_up().table(totals.TOTALS_TABLE)


def stream_daily_update_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count updates, withdrawals and late arrivals per change date and fund."""
    updates = Tables(spark, data_dir).stream("contribution_updates")
    job = totals.build_daily_update_activity_job(
        updates, resolve_output_folder(spark, out_dir)
    )
    return job.catch_up().table(totals.TOTALS_TABLE)


def stream_contribution_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert corrections, reassignments and withdrawals, and return totals per fund and year."""
    tables = Tables(spark, data_dir)
    job = versions.build_contribution_upsert_job(
        tables.contributions,
        tables.stream("contribution_updates"),
        resolve_output_folder(spark, out_dir),
    )
    return job.catch_up().table(maintenance.FUND_TOTALS)


def stream_pledge_fulfilment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return updates that settled or reopened a pledge, corrected for late-arriving versions."""
    updates = Tables(spark, data_dir).stream("contribution_updates")
    job = versions.build_pledge_fulfilment_job(
        updates, resolve_output_folder(spark, out_dir)
    )
    return versions.read_active_events(job.catch_up())


def stream_global_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest the global fund's XML files and return totals per year and donor."""
    downloads = Tables(spark, data_dir).stream("global_feed_files")
    job = feeds.build_global_feed_ingest_job(
        downloads, resolve_output_folder(spark, out_dir)
    )
    return job.catch_up().table(feeds.DONOR_TOTALS_TABLE)


def stream_supported_projects(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return projects matching the donor's funding by fund and year, in either arrival order."""
    tables = Tables(spark, data_dir)
    job = linking.supported_projects(
        tables.stream("fund_projects"),
        tables.stream("fund_contributions"),
        scope.donor,
        resolve_output_folder(spark, out_dir),
    )
    return job.catch_up().table(linking.MATCHED_TABLE)
