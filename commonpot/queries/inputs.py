"""Inputs shared by multiple queries."""

from pyspark.sql import DataFrame

from commonpot.jobs import reports
from commonpot.operators.instalments import flatten
from commonpot.operators.selection import filter_donor_year, filter_global_donor_year
from commonpot.plans import summary
from commonpot.settings import Scope
from commonpot.sinks.releases import Release, publish_table
from commonpot.sources.tables import Tables


def build_summary_from_tables(tables: Tables, scope: Scope) -> DataFrame:
    """Build the combined summary directly from the stored tables."""
    return summary.combined_summary(
        filter_donor_year(tables.contributions, scope),
        flatten(filter_global_donor_year(tables.global_contributions, scope)),
        tables.announcements,
        tables.aliases,
    )


def publish_combined_summary(tables: Tables, folder: str, scope: Scope) -> Release:
    """Publish the combined summary under `folder` for downstream jobs."""
    return publish_table(
        build_summary_from_tables(tables, scope),
        f"{folder}/combined_summary",
        reports.SUMMARY,
    )
