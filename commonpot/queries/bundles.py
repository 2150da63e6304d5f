"""Queries that publish bundles and exports and return a summary of the written output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonpot.jobs import bundles, exports
from commonpot.jobs.methodology import Provenance
from commonpot.jobs.refresh import RefreshRun
from commonpot.operators.linking import FUND_ID, FUND_NAME
from commonpot.settings import DEFAULT_SCOPE, Scope
from commonpot.sinks.releases import Release
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder


def country_fund_refresh(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the country-fund bundle from the CSV downloads and return its contents table."""
    tables = Tables(spark, data_dir)
    source_path = tables.path("fund_feed_files")
    bundle = bundles.publish_country_fund_bundle(
        tables.csv_downloads,
        tables.announcements,
        tables.aliases,
        resolve_output_folder(spark, out_dir),
        scope,
        Provenance(source_path, source_path),
    )
    return bundle.table(bundles.CONTENTS)


def donor_funding_bundle(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the donor's funding bundle from the CSV downloads and return its contents table."""
    tables = Tables(spark, data_dir)
    source_path = tables.path("fund_feed_files")
    bundle = bundles.publish_donor_funding_bundle(
        tables.csv_downloads,
        resolve_output_folder(spark, out_dir),
        scope,
        Provenance(source_path, source_path),
    )
    return bundle.table(bundles.CONTENTS)


def global_fund_refresh(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the global-fund bundle from the year's XML files and return its contents table."""
    tables = Tables(spark, data_dir)
    source_path = tables.path("global_feed_files")
    bundle = bundles.publish_global_fund_bundle(
        tables.xml_downloads,
        resolve_output_folder(spark, out_dir),
        scope,
        Provenance(source_path, source_path),
    )
    return bundle.table(bundles.CONTENTS)


def full_refresh_with_restart(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate a restart: stop the pipeline before it publishes the summary, then resume it."""
    refresh = RefreshRun(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir), scope
    )
    refresh.run(hold_at="combined_summary")
    refresh.run()
    return refresh.report()


def export_projects_by_fund_id(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the year's projects by supported fund id and list the partitions."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    release = exports.export_by_fund_id(
        tables.projects, tables.contributions, output_dir, scope
    )
    return _read_fund_slice_index(release, FUND_ID)


def export_projects_by_fund_name(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the year's projects by supported fund name and list the partitions, even if empty."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    release = exports.export_by_fund_name(
        tables.projects, tables.contributions, output_dir, scope
    )
    return _read_fund_slice_index(release, FUND_NAME)


def export_global_projects_by_country(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the year's global-fund projects by country and list the partitions."""
    projects = Tables(spark, data_dir).global_projects
    release = exports.export_by_country(
        projects, resolve_output_folder(spark, out_dir), scope.year
    )
    return release.table(exports.SLICE_INDEX).select(
        "country_name",
        "slice_no",
        "slice_label",
        "label_shared",
        "row_count",
        F.col("amount_total").alias("approved_total"),
    )


def export_raw_projects_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all projects to CSV and read back the main columns as an external consumer would."""
    tables = Tables(spark, data_dir)
    release = exports.export_csv(
        tables.projects, tables.aliases, resolve_output_folder(spark, out_dir)
    )
    return release.table(exports.PROJECTS_CSV).select(
        "chf_project_code",
        "allocation_year",
        FUND_ID,
        FUND_NAME,
        "country",
        "organization_name",
        "project_title",
        "project_summary",
        "budget",
        "approval_date",
    )


def _read_fund_slice_index(release: Release, key: str) -> DataFrame:
    return release.table(exports.SLICE_INDEX).select(
        key,
        "slice_no",
        "slice_label",
        "row_count",
        F.col("amount_total").alias("budget_total"),
    )
