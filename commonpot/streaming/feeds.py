"""Streaming ingestion of the global fund's contribution files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.functions.money import total
from commonpot.functions.text import strip
from commonpot.operators.linking import semi_join
from commonpot.operators.scaling import broadcast_if_small, checkpoint
from commonpot.operators.selection import filter_not_null
from commonpot.sinks.quarantine import append_entries
from commonpot.sinks.releases import DraftRelease
from commonpot.sources import xml_feed
from commonpot.sources.downloads import CONTRIBUTION, of_feed_or_unknown
from commonpot.streaming.runner import StreamJob
from commonpot.streaming.totals import merge_totals

RECORDS = "records"
DONOR_TOTALS_TABLE = "donor_totals"
SEEN_FILES_TABLE = "seen_files"

_GROUP_KEYS = ("contribution_year", "donor")
_AMOUNT_COLUMNS = {
    "pledged": "pledge_amount_usd",
    "received": "received_amount_usd",
    "written_off": "writeoff_amount_usd",
    "outstanding": "outstanding_amount_usd",
}


def build_global_feed_ingest_job(xml_downloads_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each file's flattened `records` exactly once.

    The job also quarantines invalid files and maintains `donor_totals`.
    """
    return StreamJob(
        of_feed_or_unknown(xml_downloads_df, CONTRIBUTION), _load_files, folder
    )


def _filter_new_files(draft: DraftRelease, batch: DataFrame) -> DataFrame:
    """Return unseen files, deduplicated by ID, and record them as seen.

    Only files duplicated within the batch are shuffled.
    """
    file_ids_df = checkpoint(
        batch.groupBy("file_id").agg(F.count("*").alias("deliveries"))
    )
    if SEEN_FILES_TABLE in draft.tables:
        file_ids_df = checkpoint(
            file_ids_df.join(
                draft.search(SEEN_FILES_TABLE, file_ids_df), "file_id", "left_anti"
            )
        )
    draft.append(
        SEEN_FILES_TABLE, file_ids_df.select("file_id"), searched_by=["file_id"]
    )
    unique_df, duplicates_df = (
        semi_join(
            batch, broadcast_if_small(file_ids_df.where(condition).select("file_id"))
        )
        for condition in ("deliveries = 1", "deliveries > 1")
    )
    return unique_df.union(duplicates_df.dropDuplicates(["file_id"]))


def _load_files(draft: DraftRelease, batch: DataFrame) -> None:
    new_files_df = _filter_new_files(draft, batch)
    records_df = append_entries(
        draft, RECORDS, xml_feed.contribution_entries(new_files_df)
    )
    totals_df = (
        filter_not_null(records_df.withColumn("donor", strip("donor")), *_GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_id").alias("file_count"),
            *(total(column).alias(name) for name, column in _AMOUNT_COLUMNS.items()),
        )
    )
    agg_funcs = {"records": F.sum, "file_count": F.sum} | dict.fromkeys(
        _AMOUNT_COLUMNS, total
    )
    merge_totals(draft, DONOR_TOTALS_TABLE, totals_df, _GROUP_KEYS, agg_funcs)
