"""Tests that streaming results are unaffected by arrival order, restarts and redelivery."""

import random
import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from commonpot.jobs import maintenance
from commonpot.queries import streams
from commonpot.sinks.releases import (
    MAX_PARTS,
    DraftRelease,
    get_current_release,
    publishing,
)
from commonpot.sources.tables import Tables
from commonpot.streaming import linking, totals, versions
from tests.helpers import add_table_file, rows, stored, write_tables


def fail_before_publishing(draft, publish=DraftRelease.publish):
    raise RuntimeError("stopped on purpose")


def fail_after_publishing(draft, publish=DraftRelease.publish):
    publish(draft)
    raise RuntimeError("stopped on purpose")


def test_small_batches_are_compacted_without_rewriting_large_part(spark, out_dir):
    def publish_batch(start: int, end: int) -> DraftRelease:
        increments = spark.range(start, end, numPartitions=1).selectExpr(
            "id", "1L AS seen"
        )
        with publishing(spark, out_dir, amend=True) as draft:
            draft.append("log", increments)
            totals.merge_totals(draft, "totals", increments, ["id"], {"seen": F.sum})
        return draft

    first = publish_batch(0, 100_000)
    for batch_id in range(30):
        latest = publish_batch(batch_id % 3, batch_id % 3 + 1)
        for name, table in latest.tables.items():
            assert (
                len(table.parts) < MAX_PARTS
                and table.parts[0] == first.tables[name].parts[0]
            )
    assert Path(out_dir, "releases", "00000031.json").stat().st_size < 2000
    assert rows(latest.table("totals").where("seen > 1")) == [(0, 11), (1, 11), (2, 11)]
    assert (latest.table("log").count(), latest.table("totals").count()) == (
        100_030,
        100_000,
    )


def test_running_stream_deduplicates_redelivered_updates(
    spark, awkward, tmp_path, out_dir
):
    landing = write_tables(tmp_path / "landing")
    updates = Tables(spark, landing).stream("contribution_updates", files_per_batch=1)
    query = totals.build_daily_update_activity_job(updates, out_dir).start(
        every="100 milliseconds"
    )
    try:
        for delivery in ("first", "second", "third"):
            add_table_file(
                landing,
                "contribution_updates",
                delivery,
                stored(awkward, "contribution_updates"),
            )
        query.processAllAvailable()
    finally:
        query.stop()
    release = get_current_release(spark, out_dir)
    assert release.number == 4
    expected = streams.stream_daily_update_activity(spark, awkward)
    assert rows(release.table(totals.TOTALS_TABLE)) == rows(expected)


def test_late_update_retracts_fulfilment_event(spark, tmp_path, out_dir):
    def make_paid_update(update_id, day):
        return {
            "update_id": update_id,
            "contribution_code": "C1",
            "changed_at": datetime(2026, 10, day),
            "withdrawn": False,
            "pledge_amt": Decimal(5),
            "paid_amt": Decimal(5),
        }

    landing = write_tables(
        tmp_path / "landing", contribution_updates=[make_paid_update(1, day=9)]
    )
    assert rows(
        streams.stream_pledge_fulfilment(spark, landing, out_dir), "update_id"
    ) == [(1,)]

    add_table_file(
        landing, "contribution_updates", "late", [make_paid_update(2, day=3)]
    )
    assert rows(
        streams.stream_pledge_fulfilment(spark, landing, out_dir), "update_id"
    ) == [(2,)]
    events = get_current_release(spark, out_dir).table(versions.EVENTS_TABLE)
    assert rows(events, "update_id", "cancelled") == [(1, True), (2, False)]


def test_pending_projects_are_emitted_once_and_evicted_when_half_match(
    spark, tmp_path, out_dir
):
    projects = [{"allocation_year": 2026, "pooled_fund_id": n // 2} for n in range(8)]
    landing = write_tables(tmp_path / "landing", fund_projects=projects)
    assert streams.stream_supported_projects(spark, landing, out_dir=out_dir).isEmpty()

    for fund_id, pending_count in enumerate([8, 4, 2, 0]):
        contribution = {
            "donor_name": "United States",
            "fiscal_year": 2026,
            "pooled_fund_id": fund_id,
        }
        add_table_file(landing, "fund_contributions", f"fund-{fund_id}", [contribution])
        matched = streams.stream_supported_projects(spark, landing, out_dir=out_dir)
        assert rows(matched, "pooled_fund_id") == [
            (n // 2,) for n in range(2 * fund_id + 2)
        ]
        assert (
            get_current_release(spark, out_dir).table(linking.PENDING_TABLE).count()
            == pending_count
        )


def test_recreated_store_replays_all_updates(spark, awkward, out_dir):
    expected = rows(streams.stream_contribution_upsert(spark, awkward, out_dir))
    maintenance.create_contribution_store(Tables(spark, awkward).contributions, out_dir)
    assert rows(streams.stream_contribution_upsert(spark, awkward, out_dir)) == expected


def test_resume_without_checkpoint_raises(spark, awkward, tmp_path, out_dir):
    streams.stream_donor_fund_totals(spark, awkward, out_dir)
    copy_dir = shutil.copytree(
        out_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(FileNotFoundError, match="is gone"):
        streams.stream_donor_fund_totals(spark, awkward, str(copy_dir))


def test_stream_without_input_files_publishes_empty_tables(spark, tmp_path, out_dir):
    (tmp_path / "fund_contributions.parquet").mkdir()
    result = streams.stream_donor_fund_totals(spark, str(tmp_path), out_dir)
    assert result.isEmpty()
    assert "last_paid_date" in result.columns

    row = {
        "donor_name": "Elan",
        "fiscal_year": 2026,
        "pooled_fund_id": 1,
        "pooled_fund_name": "",
    }
    add_table_file(tmp_path, "fund_contributions", "first", [row])
    assert streams.stream_donor_fund_totals(spark, str(tmp_path), out_dir).count() == 1
