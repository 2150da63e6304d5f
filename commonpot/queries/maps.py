"""Geospatial queries on funding and projects."""

from pyspark.sql import DataFrame, SparkSession

from commonpot.jobs import reports
from commonpot.operators.linking import get_linked_projects
from commonpot.plans import maps
from commonpot.queries.inputs import publish_combined_summary, build_summary_from_tables
from commonpot.settings import DEFAULT_SCOPE, Scope
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder


def choropleth_table(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish choropleth data for the donor's country funds, using the map's country names."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    summary_release = publish_combined_summary(tables, folder, scope)
    return reports.publish_choropleth(summary_release, tables.aliases, folder).table(
        reports.CHOROPLETH
    )


def map_label_table(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish one map label per fund and boundary, with the colour scale maximum."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    summary_release = publish_combined_summary(tables, folder, scope)
    release = reports.publish_labelled_map(
        summary_release, tables.boundaries, tables.aliases, folder
    )
    return release.table(reports.LABELS)


def funded_boundaries(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the map's base layer: every country boundary, with the donor's funding if any."""
    tables = Tables(spark, data_dir)
    return maps.join_funds_to_boundaries(
        build_summary_from_tables(tables, scope), tables.boundaries, tables.aliases
    )


def unmapped_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that match no boundary, with their amounts and the most similar boundary name."""
    tables = Tables(spark, data_dir)
    return maps.find_unmapped_funds(
        tables.contributions, tables.boundaries, tables.aliases
    )


def projects_by_boundary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate supported funds' projects by the country boundary containing their coordinates."""
    tables = Tables(spark, data_dir)
    linked_projects = get_linked_projects(tables.projects, tables.contributions, scope)
    return maps.projects_by_boundary(linked_projects, tables.boundaries)


def country_totals_both_mechanisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved amounts per year and country for the country funds and the global fund."""
    tables = Tables(spark, data_dir)
    return maps.compute_country_totals(
        tables.projects, tables.global_projects, tables.aliases
    )
