"""Tests for atomic release publishing and lossless write/read round trips."""

import csv
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from commonpot.jobs import exports, reports
from commonpot.queries import funding
from commonpot.settings import DEFAULT_SCOPE
from commonpot.sinks.releases import (
    MAX_PARTS,
    get_current_release,
    publish_table,
    publishing,
    start_draft,
    list_unreferenced_paths,
)
from commonpot.sinks.slices import write_slices
from commonpot.storage import Folder
from tests.helpers import make_df, rows


def read_csv_without_spark(release, table_name):
    """Read a CSV table into a list of dicts using the standard library parser."""
    csv.field_size_limit(2**30)
    csv_rows = []
    for path in sorted(Path(release.paths(table_name)[0]).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            csv_rows += csv.DictReader(file)
    return csv_rows


def test_unpublished_draft_is_not_visible(spark, out_dir):
    start_draft(spark, out_dir).write("numbers", spark.range(3))
    with pytest.raises(FileNotFoundError):
        get_current_release(spark, out_dir)


def test_failed_job_preserves_previous_release(spark, out_dir):
    publish_table(spark.range(1), out_dir, "numbers")
    with pytest.raises(Exception, match="halfway"), publishing(spark, out_dir) as draft:
        failing_df = spark.range(1).select(F.raise_error("halfway").cast("int"))
        draft.write_all({"numbers": spark.range(5), "broken": failing_df})
    release = get_current_release(spark, out_dir)
    assert list(release.tables) == ["numbers"]
    assert rows(release.table("numbers")) == [(0,)]


def test_new_release_replaces_all_tables_and_old_release_stays_readable(spark, out_dir):
    old_release = publish_table(spark.range(1), out_dir, "old")
    publish_table(spark.range(2), out_dir, "new")
    with pytest.raises(KeyError, match="only \\['new'\\]"):
        get_current_release(spark, out_dir).table("old")
    assert old_release.table("old").count() == 1


def test_unreferenced_paths_exclude_current_tables_and_active_drafts(spark, out_dir):
    old_release = publish_table(spark.range(1), out_dir, "replaced")
    publish_table(spark.range(1), out_dir, "kept")
    with publishing(spark, out_dir, amend=True) as draft:
        draft.append("kept", spark.range(1))
    start_draft(spark, out_dir).write("in_progress", spark.range(1))
    Path(out_dir, "00000001 notes of my own").mkdir()
    assert list_unreferenced_paths(spark, out_dir) == [
        str(Path(old_release.paths("replaced")[0]).parent),
        f"{out_dir}/releases/00000001.json",
        f"{out_dir}/releases/00000002.json",
    ]


def test_second_concurrent_writer_fails_to_publish(spark, out_dir):
    first = start_draft(spark, out_dir)
    second = start_draft(spark, out_dir)
    first.write("numbers", spark.range(1))
    second.write("numbers", spark.range(2))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert get_current_release(spark, out_dir).table("numbers").count() == 1


def test_upserts_keep_latest_row_and_are_compacted(spark, out_dir):
    expected = {}
    for batch_id in range(MAX_PARTS + 2):
        updates = {batch_id % 3: batch_id, 100 + batch_id: None}
        expected |= updates
        with publishing(spark, out_dir, amend=True) as draft:
            updates_df = spark.createDataFrame(
                list(updates.items()), "key int, value int"
            )
            draft.upsert("values", updates_df, ["key"])
    release = get_current_release(spark, out_dir)
    assert rows(release.table("values")) == sorted(expected.items())
    assert len(release.paths("values")) < MAX_PARTS


def test_search_prunes_non_matching_row_groups(spark, out_dir):
    with publishing(spark, out_dir) as draft:
        draft.append("numbers", spark.range(200_000), searched_by=["id"])
    result = draft.search("numbers", spark.range(77, 78))
    assert result.collect() == [(77,)]
    stage = result._jdf.queryExecution().executedPlan().executedPlan().plan()
    assert (
        stage.collectLeaves().head().metrics().apply("numOutputRows").value() < 50_000
    )


@pytest.mark.parametrize("hint", ["1", "", "9"])
def test_current_release_resolves_despite_stale_or_corrupt_hint(spark, out_dir, hint):
    for _ in range(3):
        start_draft(spark, out_dir).publish()
    Folder(spark, f"{out_dir}/releases").replace_text("_recent", hint)
    assert get_current_release(spark, out_dir).number == 3


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, out_dir):
    # Generate random combinations of tokens that have special meaning in various CSV dialects.
    tokens = [*"\"',\n\r\\ \t#é𝔘\ufeff\0", "\r\n", "NA"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000)]
    ts = datetime(2026, 3, 8, 2, 30, 0, 1)
    day = date(2026, 1, 2)
    records = [
        (text, Decimal("200000000.00"), ts, day, text) for text in [*texts, "x" * 10**6]
    ]
    schema = "first string, amount decimal(20,2), moment timestamp_ntz, day date, last string"
    with publishing(spark, out_dir) as draft:
        draft.write_csv("texts", spark.createDataFrame(records, schema))
    assert rows(draft.table("texts")) == sorted(records)

    csv_rows = [
        (row["first"], row["amount"], row["last"])
        for row in read_csv_without_spark(draft, "texts")
    ]
    assert sorted(csv_rows) == sorted(
        (text, "200000000.00", text) for text, *_ in records
    )


def test_crosswalk_csv_is_sorted_by_row_number(spark, awkward, out_dir):
    row_count = funding.annotated_crosswalk(spark, awkward, out_dir=out_dir).count()
    csv_rows = read_csv_without_spark(
        get_current_release(spark, out_dir), reports.CSV_TABLE
    )
    assert [int(row["row_no"]) for row in csv_rows] == list(range(1, row_count + 1))
    assert csv_rows[-1]["country"] == "TOTAL"


def test_slice_keys_support_arbitrary_strings(spark, out_dir):
    keys = ["", " ", "a", "A", "a/b", "a%2Fb", "..", "007", "7", "é" * 500, "é" * 501]
    df = spark.createDataFrame([(key,) for key in [*keys, *keys, None]], "name string")
    with publishing(spark, out_dir) as draft:
        written_df = write_slices(draft, "slices", df, "name")
    assert rows(written_df, "name") == sorted((key,) for key in keys * 2)
    partition_dirs = {
        path.name.lower() for path in Path(draft.paths("slices")[0]).glob("slice=*")
    }
    assert len(partition_dirs) == len(keys)


def test_large_slice_is_written_by_multiple_tasks(spark, configure, out_dir):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    fund = F.when(F.col("id") % 1000 == 0, 2).otherwise(1).alias("fund")
    df = spark.range(100_000, numPartitions=8).select("*", fund)
    with publishing(spark, out_dir) as draft:
        write_slices(draft, "slices", df, "fund")
    file_counts = Counter(
        path.parent.name for path in Path(draft.paths("slices")[0]).glob("*/*.parquet")
    )
    assert file_counts["slice=1"] >= 4
    assert file_counts["slice=2"] == 1


def test_rerun_drops_stale_slices(spark, out_dir):
    projects = [
        {"allocation_year": 2026, "pooled_fund_id": fund_id} for fund_id in (1, 2)
    ]
    for fund_ids in ((1, 2), (2,)):
        contributions = [
            {
                "fiscal_year": 2026,
                "donor_name": "United States",
                "pooled_fund_id": fund_id,
            }
            for fund_id in fund_ids
        ]
        exports.export_by_fund_id(
            make_df(spark, "fund_projects", projects),
            make_df(spark, "fund_contributions", contributions),
            out_dir,
            DEFAULT_SCOPE,
        )
    release = get_current_release(spark, out_dir)
    assert rows(release.table(exports.SLICES), "pooled_fund_id") == [(2,)]
    assert rows(release.table(exports.SLICE_INDEX), "slice_no", "slice_label") == [
        (1, "CBPF_2")
    ]
