"""Incremental updates to stored tables, without rewriting unchanged data.

The contribution store holds the initial `snapshot` and, in `winners`, the latest update for each
contribution code. Withdrawals are kept there as tombstones, so a late-arriving older version cannot
restore a deleted record. `fund_totals` is updated incrementally with the deltas from each merge.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.functions.money import sum_counts, total
from commonpot.operators.linking import FUND_ID
from commonpot.operators.scaling import checkpoint
from commonpot.operators.selection import filter_not_null, filter_feed_year
from commonpot.operators.totals import union_by_name
from commonpot.operators.versions import (
    CONTRIBUTION_CODE,
    VERSION_ORDER,
    update_rejection_reason,
    get_latest_updates,
)
from commonpot.plans import changes
from commonpot.schemas import UPDATES
from commonpot.sinks.quarantine import QUARANTINE, append_entries
from commonpot.sinks.releases import DraftRelease, Release, publishing, run_concurrently
from commonpot.sources import xml_feed
from commonpot.sources.downloads import PROJECT, of_feed_or_unknown

SNAPSHOT = "snapshot"
LATEST_UPDATES = "winners"
FUND_TOTALS = "fund_totals"
GLOBAL_PROJECTS = "global_projects"


def create_contribution_store(snapshot: DataFrame, folder: str) -> Release:
    """Initialize a store from a snapshot, replacing any existing store in the folder."""
    empty_updates = snapshot.sparkSession.range(0).select(
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in UPDATES.items()
        )
    )
    with publishing(snapshot.sparkSession, folder) as draft:
        run_concurrently(
            draft.spark,
            partial(draft.append, SNAPSHOT, snapshot, searched_by=[CONTRIBUTION_CODE]),
            partial(
                draft.upsert,
                LATEST_UPDATES,
                empty_updates,
                [CONTRIBUTION_CODE],
                searched_by=[CONTRIBUTION_CODE],
            ),
            partial(
                draft.append,
                QUARANTINE,
                _get_invalid_updates(empty_updates),
                searched_by=["update_id"],
            ),
            partial(
                draft.write,
                FUND_TOTALS,
                _aggregate_fund_totals(_to_signed_deltas(snapshot, 1)),
            ),
        )
    return draft


def read_current_contributions(store: Release) -> DataFrame:
    """Read a store's contributions with all merged updates applied."""
    return changes.apply_latest_updates(
        store.table(SNAPSHOT), store.table(LATEST_UPDATES)
    )


def merge_updates(updates: DataFrame, folder: str) -> Release:
    """Merge inserts, updates and withdrawals into a store; idempotent and order-independent."""
    with publishing(updates.sparkSession, folder, amend=True) as store:
        apply_updates(store, updates)
    return store


def apply_updates(store: DraftRelease, updates: DataFrame) -> None:
    """Merge updates into a store's draft release, reading only the affected contribution codes.

    Invalid updates are quarantined, skipping any `update_id` that is already in quarantine.
    """
    invalid_updates = checkpoint(_get_invalid_updates(updates))
    new_invalid_updates = checkpoint(
        invalid_updates.join(
            store.search(QUARANTINE, invalid_updates), "update_id", "anti"
        )
    )
    if not new_invalid_updates.isEmpty():
        store.append(QUARANTINE, new_invalid_updates)

    newer_updates = checkpoint(_get_newer_updates(store, updates))
    if newer_updates.isEmpty():
        return
    # A code's first update supersedes its snapshot rows; later ones supersede the previous update.
    first_updates = newer_updates.where(F.isnull("replaced"))
    is_active = ~F.col("withdrawn")
    totals_and_deltas = union_by_name(
        store.table(FUND_TOTALS),
        _to_signed_deltas(newer_updates.where(is_active), 1),
        _to_signed_deltas(newer_updates.select("replaced.*").where(is_active), -1),
        _to_signed_deltas(store.search(SNAPSHOT, first_updates), -1),
    )
    store.write(FUND_TOTALS, _aggregate_fund_totals(totals_and_deltas))
    store.upsert(LATEST_UPDATES, newer_updates.select(*UPDATES), [CONTRIBUTION_CODE])


def _get_invalid_updates(updates: DataFrame) -> DataFrame:
    return filter_not_null(
        updates.select(*UPDATES, update_rejection_reason().alias("reason")), "reason"
    ).distinct()


def _get_newer_updates(store: Release, updates: DataFrame) -> DataFrame:
    """Return each code's latest update if newer than any stored one, which goes in `replaced`."""
    incoming_updates = checkpoint(get_latest_updates(updates))
    stored_updates = store.search(LATEST_UPDATES, incoming_updates).select(
        CONTRIBUTION_CODE,
        F.struct(*VERSION_ORDER).alias("to_beat"),
        F.struct(*UPDATES).alias("replaced"),
    )
    is_newer = F.isnull("to_beat") | (F.struct(*VERSION_ORDER) > F.col("to_beat"))
    return incoming_updates.join(stored_updates, CONTRIBUTION_CODE, "left").where(
        is_newer
    )


def _to_signed_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    """Convert contributions to deltas that add to (+1) or subtract from (-1) the fund totals."""
    return filter_not_null(contributions, FUND_ID, "fiscal_year").select(
        FUND_ID,
        "fiscal_year",
        F.lit(sign).alias("row_count"),
        (F.col("pledge_amt") * sign).alias("pledged"),
        (F.col("paid_amt") * sign).alias("paid"),
    )


def _aggregate_fund_totals(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(FUND_ID, "fiscal_year")
        .agg(
            sum_counts("row_count").alias("row_count"),
            total("pledged").alias("pledged"),
            total("paid").alias("paid"),
        )
        .where(F.col("row_count") > 0)
    )


def store_global_projects(global_projects: DataFrame, folder: str) -> Release:
    """Publish global-fund projects partitioned by year, so that a single year can be reloaded."""
    with publishing(global_projects.sparkSession, folder) as draft:
        draft.replace_partitions(GLOBAL_PROJECTS, global_projects, "feed_year")
        draft.details["reloaded_years"] = []
    return draft


def reload_year(xml_downloads: DataFrame, folder: str, year: int) -> Release:
    """Overwrite one year's partition of the stored projects, unless the download has no records."""
    project_files = of_feed_or_unknown(filter_feed_year(xml_downloads, year), PROJECT)
    with publishing(xml_downloads.sparkSession, folder, amend=True) as store:
        columns = store.table(GLOBAL_PROJECTS).columns
        store.omit("download", QUARANTINE)
        staged_projects = append_entries(
            store, "download", xml_feed.project_entries(project_files)
        )
        if store.replace_partitions(
            GLOBAL_PROJECTS, staged_projects.select(*columns), "feed_year"
        ):
            store.details["reloaded_years"] = sorted(
                {*store.details["reloaded_years"], year}
            )
    return store


def summarize_stored_years(store: Release) -> DataFrame:
    """Aggregate the stored global-fund projects by year, flagging the years that were reloaded."""
    return (
        store.table(GLOBAL_PROJECTS)
        .groupBy("feed_year")
        .agg(
            F.col("feed_year").isin(store.details["reloaded_years"]).alias("reloaded"),
            F.count("*").alias("row_count"),
            F.count("project_id").alias("project_count"),
            total("total_amount_approved").alias("approved_total"),
        )
    )
