"""Streaming jobs for contribution versions, where a late arrival can affect subsequent history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.jobs import maintenance
from commonpot.operators.scaling import broadcast_if_small, checkpoint
from commonpot.operators.totals import union_by_name
from commonpot.operators.versions import (
    CONTRIBUTION_CODE,
    VERSION_ORDER,
    get_latest_per_key,
    filter_valid_updates,
)
from commonpot.plans import changes
from commonpot.sinks.releases import DraftRelease, Release, find_release
from commonpot.streaming.runner import StreamJob

VERSIONS_TABLE = "versions"
EVENTS_TABLE = "events"


def build_contribution_upsert_job(
    snapshot_df: DataFrame, updates_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that upserts a stream of updates into a contribution store.

    The store is initialized from `snapshot_df` if it does not exist.
    """
    if find_release(snapshot_df.sparkSession, folder) is None:
        maintenance.create_contribution_store(snapshot_df, folder)
    return StreamJob(updates_df, maintenance.apply_updates, folder)


def build_pledge_fulfilment_job(updates_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains pledge settlement and reopening `events`.

    Versions are stored in a table rather than Spark's state store, where a frequently updated
    contribution code would become one unbounded value. Each batch writes only its changes: new
    events, and events invalidated by a late version, which are marked `cancelled`.
    """
    versions_df = filter_valid_updates(updates_df).select(*changes.SETTLEMENT_COLUMNS)
    return StreamJob(versions_df, _revise_events, folder)


def read_active_events(release: Release) -> DataFrame:
    """Read the events that have not been cancelled."""
    return release.table(EVENTS_TABLE).where(~F.col("cancelled")).drop("cancelled")


def _revise_events(draft: DraftRelease, batch: DataFrame) -> None:
    new_versions_df = draft.append(
        VERSIONS_TABLE, batch, searched_by=[CONTRIBUTION_CODE]
    )
    if EVENTS_TABLE in draft.tables:
        revisions_df = _compute_event_revisions(new_versions_df, draft)
    else:
        revisions_df = changes.detect_settlement_events(new_versions_df).withColumn(
            "cancelled", F.lit(False)
        )
    draft.upsert(
        EVENTS_TABLE,
        revisions_df,
        [CONTRIBUTION_CODE, "update_id"],
        searched_by=[CONTRIBUTION_CODE],
    )


def _compute_event_revisions(new_versions_df: DataFrame, release: Release) -> DataFrame:
    """Recompute each affected code's events from its earliest new version, and return the changes.

    Only the latest version before that point is needed, so older ones are never shuffled.
    """
    version_order = F.struct(*VERSION_ORDER)
    codes_df = checkpoint(
        new_versions_df.groupBy(CONTRIBUTION_CODE).agg(
            F.min(version_order).alias("since")
        )
    )
    cutoffs_df = broadcast_if_small(codes_df)
    versions_df = release.search(VERSIONS_TABLE, codes_df)
    is_affected = version_order >= F.col("since")
    keyed_df = versions_df.join(cutoffs_df, CONTRIBUTION_CODE).withColumn(
        "slot", F.when(is_affected, F.col("update_id"))
    )
    events_df = changes.detect_settlement_events(
        get_latest_per_key(keyed_df, [CONTRIBUTION_CODE, "slot"], VERSION_ORDER)
    )
    existing_events_df = (
        release.search(EVENTS_TABLE, codes_df)
        .where(~F.col("cancelled"))
        .drop("cancelled")
    )
    return (
        union_by_name(
            events_df.withColumn("is_old", F.lit(False)),
            existing_events_df.withColumn("is_old", F.lit(True)),
        )
        .join(cutoffs_df, CONTRIBUTION_CODE)
        .where(is_affected)
        .groupBy(*events_df.columns)
        .agg(F.bool_and("is_old").alias("cancelled"), F.count("*").alias("sides"))
        .where(F.col("sides") == 1)
        .drop("sides")
    )
