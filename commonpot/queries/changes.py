"""Queries for incremental table updates and change tracking."""

from pyspark.sql import DataFrame, SparkSession

from commonpot.jobs import maintenance
from commonpot.plans import changes
from commonpot.settings import DEFAULT_SCOPE, Scope
from commonpot.sinks.releases import publish_table
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder

HISTORY_TABLE = "history"
DAILY_FUNDING_TABLE = "daily_funding"


def contribution_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all updates into the contributions snapshot and return the current records."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    maintenance.create_contribution_store(tables.contributions, output_dir)
    return maintenance.read_current_contributions(
        maintenance.merge_updates(tables.updates, output_dir)
    )


def contribution_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the SCD Type 2 history of each contribution's fund and amounts."""
    history = changes.build_scd2_history(Tables(spark, data_dir).updates)
    return publish_table(
        history, resolve_output_folder(spark, out_dir), HISTORY_TABLE
    ).table(HISTORY_TABLE)


def backfill_daily_funding(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the donor's point-in-time totals per fund for each past day."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    daily_totals = changes.compute_daily_funding(
        tables.contributions, tables.updates, scope
    )
    return publish_table(daily_totals, output_dir, DAILY_FUNDING_TABLE).table(
        DAILY_FUNDING_TABLE
    )


def snapshot_funding_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per donor, year and fund that the updates add, remove or change."""
    tables = Tables(spark, data_dir)
    return changes.compute_snapshot_diff(tables.contributions, tables.updates)


def global_year_reload(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Reload the report year's global-fund projects from XML and summarize each stored year."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    maintenance.store_global_projects(tables.global_projects, output_dir)
    store = maintenance.reload_year(tables.xml_downloads, output_dir, scope.year)
    return maintenance.summarize_stored_years(store)
