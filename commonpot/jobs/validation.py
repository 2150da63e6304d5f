"""Validate files and records, and quarantine those that fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.operators.totals import union_by_name
from commonpot.plans import feed_health, quality
from commonpot.sinks.quarantine import QUARANTINE
from commonpot.sinks.releases import Release, publishing
from commonpot.sources.downloads import OK

VALIDATION_RESULTS = "verdicts"
CLEAN = "clean"


def validate_downloads(
    csv_downloads: DataFrame, xml_downloads: DataFrame, folder: str
) -> Release:
    """Publish each file's validation result to `verdicts`, and invalid files to `quarantine`."""
    files_df = feed_health.inspect_downloads(csv_downloads, xml_downloads)
    columns_by_table = {
        "good_files": [*feed_health.VERDICT_COLUMNS, "digest"],
        QUARANTINE: [column for column in files_df.columns if column != "digest"],
    }
    target_table = F.when(F.col("verdict") == OK, "good_files").otherwise(QUARANTINE)
    with publishing(files_df.sparkSession, folder) as draft:
        inspected_df = union_by_name(
            *draft.append_routed(files_df, target_table, columns_by_table).values()
        )
        draft.write(
            VALIDATION_RESULTS, feed_health.flag_duplicate_downloads(inspected_df)
        )
    return draft


def validate_contributions(contributions: DataFrame, folder: str) -> Release:
    """Publish valid contributions to `clean` and the rest to `quarantine` with failure reasons."""
    return _publish_clean_and_quarantine(
        quality.checked_contributions(contributions), folder
    )


def validate_projects(
    projects: DataFrame, boundaries: DataFrame, folder: str
) -> Release:
    """Publish valid projects to `clean` and the rest to `quarantine` with failure reasons."""
    return _publish_clean_and_quarantine(
        quality.checked_projects(projects, boundaries), folder
    )


def _publish_clean_and_quarantine(checked_df: DataFrame, folder: str) -> Release:
    target_table = F.when(F.col("reasons") == "", CLEAN).otherwise(QUARANTINE)
    columns_by_table = {
        CLEAN: checked_df.drop("reasons").columns,
        QUARANTINE: checked_df.columns,
    }
    with publishing(checked_df.sparkSession, folder) as draft:
        draft.append_routed(checked_df, target_table, columns_by_table)
    return draft
