"""Running totals, maintained by upserting only the rows that each batch changes."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.operators.linking import FUND_ID, FUND_NAME
from commonpot.operators.scaling import checkpoint
from commonpot.operators.selection import filter_not_null, with_donor
from commonpot.operators.totals import funding_aggs, union_by_name
from commonpot.sinks.releases import DraftRelease
from commonpot.streaming.runner import StreamJob

TOTALS_TABLE = "totals"

LATENESS_THRESHOLD = timedelta(hours=24)


def build_donor_fund_totals_job(contributions_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains contribution `totals` per donor, year and fund."""
    keys = ["donor", "fiscal_year", FUND_ID, "fund"]
    totals_df = (
        filter_not_null(
            with_donor(contributions_df).withColumnRenamed(FUND_NAME, "fund"), *keys
        )
        .groupBy(*keys)
        .agg(*funding_aggs(), F.max("paid_date").alias("last_paid_date"))
    )

    def upsert_totals(draft: DraftRelease, changed_df: DataFrame) -> None:
        draft.upsert(TOTALS_TABLE, changed_df, keys)

    return StreamJob(totals_df, upsert_totals, folder, output_mode="update")


def build_daily_update_activity_job(updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains `totals` of deduplicated updates per change date and fund."""
    valid_df = filter_not_null(updates, "changed_at", FUND_ID).select(
        "update_id", "changed_at", "received_at", "withdrawn", FUND_ID
    )
    return StreamJob(
        _deduplicate_stream(valid_df), _count_updates, folder, output_mode="update"
    )


def merge_totals(
    draft: DraftRelease,
    name: str,
    totals_df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge one batch's totals into a table, using each measure's function in `agg_funcs`."""
    if name in draft.tables:
        totals_df = checkpoint(totals_df)
        existing_df = draft.search(name, totals_df)
        agg_exprs = (
            agg_func(measure).alias(measure) for measure, agg_func in agg_funcs.items()
        )
        totals_df = union_by_name(existing_df, totals_df).groupBy(*keys).agg(*agg_exprs)
    draft.upsert(name, totals_df, keys, searched_by=keys)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    `dropDuplicates` would shuffle every copy of a row to one task, while partial aggregation merges
    them before the shuffle. Spark assigns each batch one timestamp, which is stable across replays,
    so a row is new as long as all of its copies have the same timestamp.
    """
    return (
        stream_df.withColumn("batch", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .where(F.col("is_new"))
        .drop("is_new")
    )


def _count_updates(draft: DraftRelease, updates: DataFrame) -> None:
    keys = ["change_date", FUND_ID]
    activity_df = (
        updates.withColumn("change_date", F.col("changed_at").cast("date"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("update_count"),
            F.count_if("withdrawn").alias("withdrawn_count"),
            F.count_if(
                F.col("received_at") > F.col("changed_at") + LATENESS_THRESHOLD
            ).alias("late_count"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    count_aggs = dict.fromkeys(["update_count", "withdrawn_count", "late_count"], F.sum)
    merge_totals(
        draft, TOTALS_TABLE, activity_df, keys, count_aggs | {"last_received_at": F.max}
    )
