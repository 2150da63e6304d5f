"""Test feed ingestion and validation against a pure-Python reference implementation."""

import pytest

from commonpot import schemas
from commonpot.queries import changes, feeds, streams
from tests import plain_feeds
from tests.awkward_tables import column_to_xml_tag
from tests.helpers import assert_same_rows, group_records, rows, stored, sum_column
from tests.plain_feeds import csv_files, records, xml_files

HEADER = ",".join(column_to_xml_tag(column) for column in schemas.CONTRIBUTIONS)


def assert_matches_records(result, expected_records):
    assert_same_rows(
        result, ([row[name] for name in result.columns] for row in expected_records)
    )


def compute_balance(record):
    settled = (record["received_amount_usd"] or 0) + (
        record["writeoff_amount_usd"] or 0
    )
    return (record["pledge_amount_usd"] or 0) - settled


def expected_rejections(files, feed):
    """Yield (file ID, reason) for each file or record that loading the feed should reject."""
    for file in files:
        if file.download["feed"] in (feed, "other"):
            reasons = (
                ["overlong"] * file.overlong if file.verdict == "ok" else [file.verdict]
            )
            yield from ((file.download["file_id"], reason) for reason in reasons)


def test_xml_ingest_parses_root_children_as_projects(spark, data_dir):
    result = feeds.ingest_global_project_xml(spark, data_dir)
    assert_matches_records(result, records(xml_files(data_dir), "project"))


def test_schema_drift_counts_files_per_header_name(spark, data_dir):
    expected = []
    for feed, columns in plain_feeds.CSV_COLUMNS.items():
        required = [column_to_xml_tag(column) for column in columns][:9]
        files = [
            f for f in csv_files(data_dir) if f.header and f.download["feed"] == feed
        ]
        for name in {name for file in files for name in file.header if name}:
            fetch_times = [
                file.download["fetched_at"] for file in files if name in file.header
            ]
            counts = len(fetch_times), len(files) - len(fetch_times)
            expected.append(
                (
                    feed,
                    name,
                    name in required,
                    *counts,
                    min(fetch_times),
                    max(fetch_times),
                )
            )
    assert_same_rows(feeds.feed_schema_drift(spark, data_dir), expected)


def test_coercion_loss_report_accounts_for_every_record(spark, data_dir):
    files = [
        file for file in xml_files(data_dir) if file.download["feed"] == "contribution"
    ]
    expected = []
    for column, (path, data_type) in plain_feeds.XML_COLUMNS["contribution"].items():
        raw_values = [record[column] for file in files for record in file.texts]
        invalid = [
            raw
            for raw in raw_values
            if raw and plain_feeds.parse_value(raw, data_type) is None
        ]
        parsed_count = len(raw_values) - raw_values.count(None) - len(invalid)
        if data_type != "string":
            expected.append(
                (
                    path[-1],
                    raw_values.count(None),
                    parsed_count,
                    len(invalid),
                    min(invalid or [None]),
                )
            )
    assert len(expected) == 17
    assert_same_rows(feeds.coercion_loss_report(spark, data_dir), expected)


def test_reload_replaces_one_year(spark, data_dir):
    downloaded = [
        row
        for row in records(xml_files(data_dir), "project")
        if row["feed_year"] == 2026
    ]
    by_year = group_records(stored(data_dir, "global_projects"), "feed_year")
    expected = (
        (
            year,
            projects == downloaded,
            len(projects),
            sum(project["project_id"] is not None for project in projects),
            sum_column(projects, "total_amount_approved"),
        )
        for (year,), projects in (
            by_year | group_records(downloaded, "feed_year")
        ).items()
    )
    assert_same_rows(changes.global_year_reload(spark, data_dir), expected)


def test_streaming_ingest_aggregates_by_year_and_donor(spark, data_dir):
    cleaned = (
        row
        | {
            "donor": row["donor"] and row["donor"].strip(),
            "balance": compute_balance(row),
        }
        for row in records(xml_files(data_dir), "contribution")
    )
    amount_columns = (
        "pledge_amount_usd",
        "received_amount_usd",
        "writeoff_amount_usd",
        "balance",
    )
    expected = (
        (
            *key,
            len(group),
            len({row["file_id"] for row in group}),
            *(sum_column(group, c) for c in amount_columns),
        )
        for key, group in group_records(cleaned, "contribution_year", "donor").items()
    )
    assert_same_rows(streams.stream_global_feed_ingest(spark, data_dir), expected)


def test_edge_case_files_cover_every_validation_status(awkward):
    common_statuses = {"ok", "http_error", "unknown_feed", "empty", "malformed"}
    assert {file.verdict for file in xml_files(awkward)} == common_statuses
    assert {file.verdict for file in csv_files(awkward)} == common_statuses | {
        "missing_column"
    }
