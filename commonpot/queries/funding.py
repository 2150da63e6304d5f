"""Queries comparing the donor's contributions in the report year with its announcements."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from commonpot.jobs import bundles, reader_tables, reports
from commonpot.operators.instalments import flatten
from commonpot.operators.selection import filter_donor_year, filter_global_donor_year
from commonpot.plans import crosswalk, funding, summary
from commonpot.queries.inputs import publish_combined_summary
from commonpot.settings import DEFAULT_SCOPE, SNAPSHOT_DATE, Scope
from commonpot.sinks.releases import publish_table
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder


def funding_by_fund(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the country funds that the donor supported, ranked by paid amount."""
    return funding.aggregate_funding_by_fund(
        Tables(spark, data_dir).contributions, scope
    )


def donor_contribution_listing(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List individual contributions that exactly match the donor name, with their dates."""
    return funding.list_contributions(Tables(spark, data_dir).contributions, scope)


def regional_fund_totals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the donor's annual totals for each regional scheme and for single-country funds."""
    return funding.compute_regional_totals(
        Tables(spark, data_dir).contributions, scope.donor
    )


def paid_ratio_table(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the donor's paid-to-pledged ratio per country fund and overall."""
    folder = resolve_output_folder(spark, out_dir)
    donor_df = filter_donor_year(Tables(spark, data_dir).contributions, scope)
    bundle = publish_table(
        donor_df, f"{folder}/donor_funding", bundles.funding_donor_table_name(scope)
    )
    release = reports.publish_paid_ratios(bundle, folder, scope, date.today())
    return release.table(reports.PAID_RATIOS)


def country_crosswalk(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join announced countries to the donor's funding and the projects linked by fund ID."""
    tables = Tables(spark, data_dir)
    return crosswalk.country_crosswalk(
        tables.contributions,
        tables.projects,
        tables.announcements,
        tables.aliases,
        scope,
    )


def annotated_crosswalk(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the crosswalk linked by fund name, with check marks, notes and a total row."""
    tables = Tables(spark, data_dir)
    crosswalk_df = crosswalk.build_annotated_crosswalk(
        tables.contributions,
        tables.projects,
        tables.announcements,
        tables.aliases,
        tables.note_rules,
        scope,
    )
    release = reports.publish_crosswalk(
        crosswalk_df, resolve_output_folder(spark, out_dir), scope, date.today()
    )
    return release.table(reports.CROSSWALK)


def announcement_changes(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List countries retained, added or dropped by the second announcement, and payments since."""
    tables = Tables(spark, data_dir)
    return crosswalk.announcement_changes(
        tables.announcements, tables.contributions, tables.aliases, scope
    )


def combined_funding_summary(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the donor's funding across all funds, zero-filling unfunded announced countries."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    country_bundle = publish_table(
        filter_donor_year(tables.contributions, scope),
        f"{folder}/country_funds",
        bundles.country_donor_table_name(scope),
    )
    global_bundle = publish_table(
        flatten(filter_global_donor_year(tables.global_contributions, scope)),
        f"{folder}/global_fund",
        bundles.global_donor_table_name(scope),
    )
    release = reports.publish_combined_summary(
        country_bundle,
        global_bundle,
        tables.announcements,
        tables.aliases,
        folder,
        scope,
    )
    return release.table(reports.SUMMARY)


def combined_summary_display(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the combined summary for display, with whole dollars, markers and a total row."""
    folder = resolve_output_folder(spark, out_dir)
    summary_release = publish_combined_summary(Tables(spark, data_dir), folder, scope)
    release = reports.publish_summary_display(
        summary_release, folder, scope, date.today()
    )
    return release.table(reports.DISPLAY)


def publish_reader_tables(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the three CSV reports for the prior year, then overwrite them for the report year.

    Return a description of the published files and their notes.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    for year_scope in (replace(scope, year=scope.year - 1), scope):
        reader_tables.publish(tables, folder, year_scope, as_of)
    return reader_tables.describe_published_files(spark, folder)


def coverage_by_fund(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank the donor's country and global funds by paid amount, with announcement coverage."""
    tables = Tables(spark, data_dir)
    return summary.coverage_by_fund(
        filter_donor_year(tables.contributions, scope),
        flatten(filter_global_donor_year(tables.global_contributions, scope)),
        tables.announcements,
        tables.aliases,
    )
