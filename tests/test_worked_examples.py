"""Tests that compare query output on a small synthetic dataset with hand-computed results.

The data covers null keys, ties, division by zero, rounding midpoints and period boundary dates.
"""

import csv
import json
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from commonpot import schemas
from commonpot.queries import catalog
from tests.awkward_tables import box, polygon_wkb
from tests.helpers import assert_same_rows, rows, write_tables

US = "United States"
USA = "United States of America"
AVIA = "Avia (RhPF)"
PLEDGED, PAID = 2_500_000, 1_500_000
JANUARY, FEBRUARY, MARCH, MAY = (date(2026, month, 1) for month in (1, 2, 3, 5))
OLD_TIMESTAMP = datetime(2025, 9, 29)


def make_timestamp(month: int, day: int, *time_parts: int) -> datetime:
    return datetime(2026, month, day, *time_parts)


def records(columns: str, *values: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by column name. Omitted trailing fields are written as null."""
    return [dict(zip(columns.split(), row, strict=False)) for row in values]


def instalments(*values: tuple) -> list[dict]:
    return records("amount_usd currency entry_date", *values)


INPUT_TABLES = {
    "fund_contributions": records(
        " ".join(schemas.CONTRIBUTIONS),
        (
            "C1",
            US,
            2026,
            1,
            AVIA,
            PLEDGED,
            PAID - 100,
            make_timestamp(1, 31, 23, 59),
            make_timestamp(3, 1),
        ),
        (None, f" {US}\t", 2026, 1, AVIA, None, 100),
        ("C3", US, 2026, 2, "Old Bora", Decimal("2.50"), 0, make_timestamp(7, 2)),
        (
            "C4",
            US,
            2026,
            None,
            None,
            10,
            3,
            make_timestamp(7, 1),
            make_timestamp(6, 30),
        ),
        ("C5", US.upper(), 2026, 3, "Ceto", 40, 50),
        ("C6", "Elan", 2026, 3, "Ceto", 60, 50),
        ("C7", "Elan", 2025, 1, "Avia", 20, 20, None, None, 3),
    ),
    "fund_projects": [
        core_fields | detail_fields
        for core_fields, detail_fields in zip(
            records(
                "chf_project_code allocation_year pooled_fund_id pooled_fund_name "
                "organization_name organization_type project_title budget sector_name",
                ("P1", 2026, 1, "Avia", "Aid", "NGO", "Wells", 300, "Water"),
                (None, 2026, 1, AVIA, "Box", "NGO", "Pumps", 300, "Water"),
                ("P3", 2026, 1, None, "Aid"),
                ("P3", 2026, 4, "Old Bora", "Aid", "UN", "Seeds", 0, "Food"),
                ("P5", 2025, 1, "Avia", "Aid", "NGO", "Tents", 50, "Water"),
            ),
            records(
                "beneficiaries latitude longitude start_date end_date",
                (10, 41, 11, date(2025, 12, 15), FEBRUARY),
                (0, 11, 41, date(2026, 2, 28), date(2026, 2, 28)),
                (5, None, 11, date(2026, 3, 2), MARCH),
                (1, 0, 0, date(2026, 12, 31), date(2027, 6, 1)),
                (1, -5, -5),
            ),
            strict=True,
        )
    ],
    "contribution_updates": records(
        " ".join(schemas.UPDATES),
        (
            1,
            make_timestamp(10, 1),
            make_timestamp(10, 4),
            False,
            "C6",
            "Elan",
            2026,
            3,
            "Ceto",
            60,
            60,
        ),
        (
            1,
            make_timestamp(10, 1),
            make_timestamp(10, 4),
            False,
            "C6",
            "Elan",
            2026,
            3,
            "Ceto",
            60,
            60,
        ),
        (
            2,
            make_timestamp(10, 2),
            make_timestamp(10, 4),
            False,
            "C6",
            US,
            2026,
            3,
            "Ceto",
            60,
            60,
        ),
        (
            3,
            make_timestamp(10, 3),
            make_timestamp(10, 7),
            False,
            "C6",
            US,
            2026,
            2,
            "Bora",
            60,
            None,
        ),
        (
            4,
            make_timestamp(10, 3),
            make_timestamp(10, 6),
            False,
            "C6",
            "Elan",
            2026,
            2,
            "Bora",
            60,
            0,
        ),
        (5, make_timestamp(10, 1), make_timestamp(10, 6, 23, 59), True, "C1"),
        (6, None, make_timestamp(10, 7), True, "C3"),
    ),
    "global_contributions": records(
        "contribution_id contribution_code donor contribution_year pledges receipts writeoffs",
        (
            *(1, "G1", USA, 2026),
            instalments((None, "USD"), (100, "USD", OLD_TIMESTAMP), (7,)),
            [None, *instalments((30, "EUR"))],
            instalments((5,)),
        ),
        (2, "G2", None, 2026, instalments((8,)), [], []),
    ),
    "global_projects": records(
        " ".join(schemas.GLOBAL_PROJECTS),
        (1, 2026, "Avia", "Agency", "A", "Water", "Rapid", 70),
        (None, 2026, None, "Agency", None, "", "Rapid", -80),
    ),
    "announcements": records(
        "country announcement announcement_date",
        *((country, "first", MARCH) for country in ("Avia", "Ceto")),
        *((country, "second", MAY) for country in ("Avia", "Avia", "Bora", "Duna")),
    ),
    "name_aliases": records(
        "alias_name alias_kind canonical",
        ("Old Bora", "country", "Bora"),
        ("Avia", "choropleth", "Republic of Avia"),
        ("Duna", "boundary", "D. Rep."),
    ),
    "boundaries": records(
        "boundary_name geometry_wkb",
        ("Avia", polygon_wkb(box(10, 40, 12, 42))),
        ("D. Rep.",),
    ),
}

_NULL_COUNTS = {
    "fund_contributions": [1, 0, 0, 1, 1, 1, 0, 4, 5, 6],
    "fund_projects": [1, 0, 0, 1, 0, 1, 1, 5, 1, 5, 1, 5, 1, 0, 0, 5, 1, 1],
}

EXPECTED = {
    "announcement_changes": [
        ("Avia", "retained", MARCH, PLEDGED, PAID, PAID - 100, make_timestamp(3, 1)),
        ("Bora", "added", MAY, 2.5, 0, 0, None),
        ("Ceto", "dropped", MARCH, 0, 0, 0, None),
        ("Duna", "added", MAY, 0, 0, 0, None),
    ],
    "choropleth_table": [
        ("Republic of Avia", AVIA, PLEDGED, PAID, 1_000_000, 1),
        ("Old Bora", "Old Bora", 2.5, 0, 2.5, 1),
        ("Duna", "Duna", 0, 0, 0, 0),
    ],
    "combined_summary_display": [
        (1, AVIA, "$2,500,000", "$1,500,000", "$1,000,000", "1", "✓", "✓"),
        (2, "CERF", "$100", "$30", "$70", "1", "✓", "✓"),
        (3, "Old Bora", "$2", "$0", "$2", "1", "✗", "✓"),
        (4, "Duna", "$0", "$0", "$0", "0", "✗", "✓"),
        (5, "TOTAL", "$2,500,102", "$1,500,030", "$1,000,072", "3", "", ""),
    ],
    "coverage_by_fund": [
        (
            "CBPF",
            AVIA,
            "Avia",
            PLEDGED,
            PAID,
            1_000_000,
            1,
            True,
            True,
            "Dec MOU + May Notice",
            1,
        ),
        (
            "CERF",
            "CERF",
            "Global",
            100,
            30,
            70,
            1,
            True,
            True,
            "Dec MOU + May Notice",
            2,
        ),
        ("CBPF", "Old Bora", "Bora", 2.5, 0, 2.5, 1, False, True, "May Notice only", 3),
    ],
    "headline_totals": [(2_500_012.5, 1_500_003, 2, 2, 600, 2, 1)],
    "map_label_table": [
        ("Avia", AVIA, PAID, PLEDGED, f"{AVIA}\n$2M paid\n$2M pledged", PAID, "$2M"),
        ("D. Rep.", "Duna", 0, 0, "Duna\n$0M paid\n$0M pledged", PAID, "$2M"),
    ],
    "active_projects_by_month": [
        (1, JANUARY, 1, 300, 0, 0),
        (1, FEBRUARY, 2, 600, 1, 2),
        (4, date(2026, 12, 1), 1, 0, 1, 0),
    ],
    "activities_by_sector": [
        (1, "Water", 1, 600, 10, 30.0, "Pumps"),
        (1, "Unknown", 1, 0, 5, None, None),
    ],
    "country_totals_both_mechanisms": [
        (2025, "Avia", 1, 50, 0, 0, 50),
        (2026, "", 1, 0, 0, -80, -80),
        (2026, "Avia", 1, 600, 1, 70, 670),
        (2026, "Bora", 1, 0, 0, 0, 0),
    ],
    "organization_type_breakdown": [
        ("fund_type", 1, "NGO", 1, 2, 600, 1.0),
        ("fund_type", 1, "Unknown", 1, 1, 0, 0.0),
        ("fund", 1, None, 2, 2, 600, 1.0),
        ("type", None, "NGO", 1, 2, 600, 1.0),
        ("type", None, "Unknown", 1, 1, 0, 0.0),
        ("total", None, None, 2, 2, 600, 1.0),
    ],
    "projects_per_fund": [(1, "Avia", 2, 600, 300.0), (2, None, 0, 0, None)],
    "top_organization_clusters": [("Box", 1, 300, 0, 1), ("Aid", 1, 0, 1, 2)],
    "top_organizations_per_fund_year": [
        (1, 2025, 1, "Aid", "NGO", 50, 1, 1.0),
        (1, 2026, 1, "Aid", "NGO", 300, 1, 0.5),
        (1, 2026, 2, "Box", "NGO", 300, 0, 0.5),
        (4, 2026, 1, "Aid", "UN", 0, 1, None),
    ],
    "contributions_vs_budgets": [
        (1, 2025, 20, 0, 1, 50, -30, 2.5),
        (1, 2026, PAID, PAID, 2, 600, 1_499_370, 0.0004),
        (2, 2026, 0, 0, 0, 0, 0, None),
        (3, 2026, 100, 0, 0, 0, 100, 0.0),
        (4, 2026, 0, 0, 1, 0, 0, None),
    ],
    "donor_country_year_totals": [
        (US, 2026, "Avia", AVIA, PLEDGED, PAID, 1, 1, 600),
        (US, 2026, "Bora", "Old Bora", 2.5, 0, 1, 0, 0),
        (US.upper(), 2026, "Ceto", "Ceto", 40, 50, 1, 0, 0),
        ("Elan", 2025, "Avia", "Avia", 20, 20, 1, 1, 50),
        ("Elan", 2026, "Ceto", "Ceto", 60, 50, 1, 0, 0),
    ],
    "fund_donor_concentration": [
        (1, 2026, 1, PAID, US, 1.0, 1.0, 1.0),
        (3, 2026, 2, 100, "Elan", 0.5, 0.0, 0.5),
    ],
    "fund_transfer_balance": [
        (1, 2025, 0, 20, 0, 20),
        (1, 2026, PAID, 0, 0, PAID),
        (2, 2026, 0, 0, 0, 0),
        (3, 2025, 0, 0, 20, -20),
        (3, 2026, 100, 0, 0, 100),
    ],
    "monthly_pledged_and_paid": [
        (1, JANUARY, PLEDGED, 0, PLEDGED),
        (1, FEBRUARY, 0, 0, PLEDGED),
        (1, MARCH, 0, PAID - 100, 1_000_100),
        (2, date(2026, 7, 1), 2.5, 0, 2.5),
    ],
    "outstanding_pledge_ageing": [
        ("CBPF", US, "0-90", 1, 2.5, 90),
        ("CBPF", US, "91-365", 2, 1_000_107, 242),
        ("CBPF", "Elan", "undated", 1, 10, None),
        ("CERF", USA, "366+", 1, 65, 366),
        ("CERF", "", "undated", 1, 8, None),
    ],
    "payment_delay_percentiles": [(US, 2, -1, 29, (29 * 1_499_900 - 3) / 1_499_903)],
    "first_instalment_gap": [
        (2026, "pledges", 2, 1, 108, 115, 7),
        (2026, "commitments", 0, 0, 0, 0, 0),
        (2026, "receipts", 1, 0, 30, 30, 0),
        (2026, "writeoffs", 1, 0, 5, 5, 0),
    ],
    "global_instalment_ledger": [
        (1, 2026, "pledges", 1, None, "USD", None, 0),
        (1, 2026, "pledges", 2, OLD_TIMESTAMP, "USD", 100, 100),
        (1, 2026, "pledges", 3, None, None, 7, 107),
        (1, 2026, "receipts", 2, None, "EUR", 30, 30),
        (1, 2026, "writeoffs", 1, None, None, 5, 5),
        (2, 2026, "pledges", 1, None, None, 8, 8),
    ],
    "global_validation_checks": [
        (1, "CERF contribution rows", "2"),
        (2, "CERF project rows", "2"),
        (3, "USG CERF contribution rows", "1"),
        (4, "USG donor name used", USA),
        (5, "CERF year", "2026"),
        (6, "USG pledged total", "100.00"),
        (7, "USG committed total", "0.00"),
        (8, "USG received / paid total", "30.00"),
        (9, "USG outstanding total", "65.00"),
        (10, "CERF project countries", "1"),
        (11, "CERF project agencies", "1"),
        (12, "CERF project sectors", "2"),
        (13, "Total CERF amount approved", "-10.00"),
    ],
    "summary_reconciliation": [
        (2026, "country", 1, 70, 1, -80, -10),
        (2026, "agency", 1, 70, 1, -80, -10),
        (2026, "sector", 2, -10, 0, 0, -10),
        (2026, "window", 1, -10, 0, 0, -10),
    ],
    "contribution_history": [
        ("C1", 1, 5, True, None, None, None, make_timestamp(10, 1), None),
        ("C6", 1, 1, False, 3, 60, 60, make_timestamp(10, 1), make_timestamp(10, 3)),
        ("C6", 2, 3, False, 2, 60, None, make_timestamp(10, 3), make_timestamp(10, 3)),
        ("C6", 3, 4, False, 2, 60, 0, make_timestamp(10, 3), None),
    ],
    "donor_spelling_audit": [
        (f" {US}\t", US, True, 1, 100),
        (US.upper(), US, False, 1, 50),
    ],
    "feed_profile": [
        (
            table,
            column,
            index + 1,
            len(INPUT_TABLES[table]),
            len(null_counts),
            null_counts[index],
        )
        for table, null_counts in _NULL_COUNTS.items()
        for index, column in enumerate(schemas.TABLE_SCHEMAS[table])
    ],
    "link_method_gap": [
        (2026, 1, None, "id_only", 1, 0),
        (2026, 1, "Avia", "id_only", 1, 300),
        (2026, 1, AVIA, "both", 1, 300),
        (2026, 4, "Old Bora", "name_only", 1, 0),
    ],
    "project_validation": [
        (None, 2026, 1, 300, "missing_key,swapped_position"),
        (
            *("P3", 2026, 1, None),
            "missing_key,repeated_code,no_budget,ends_before_start,missing_position",
        ),
        ("P3", 2026, 4, 0, "repeated_code,no_budget,impossible_position"),
    ],
    "snapshot_funding_diff": [
        ("Elan", 2026, 2, "added", 0, 60, 0, 0),
        ("Elan", 2026, 3, "removed", 60, 0, 50, 0),
        (US, 2026, 1, "changed", PLEDGED, 0, PAID, 100),
    ],
    "backfill_daily_funding": [
        (date(2026, 10, 4), 1, 2, PLEDGED, PAID),
        (date(2026, 10, 4), 3, 1, 60, 60),
        *((date(2026, 10, day), 1, 1, 0, 100) for day in (6, 7)),
        *((date(2026, 10, day), 2, 1, 2.5, 0) for day in (4, 6, 7)),
    ],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, worked, name):
    assert_same_rows(catalog()[name](spark, worked), EXPECTED[name])


def test_reader_tables_are_published_to_fixed_paths_with_metadata(
    spark, worked, out_dir
):
    result = catalog()["publish_reader_tables"](spark, worked, out_dir=out_dir)
    assert rows(result, "file_path", "row_count", "total_paid") == [
        ("annotated_crosswalk.csv", 5, "$1,500,000"),
        ("combined_summary_display.csv", 5, "$1,500,030"),
        ("paid_ratio_table.csv", 3, "$1,500,000"),
    ]
    assert len([name for name in os.listdir(out_dir) if not name.startswith(".")]) == 6
    with open(f"{out_dir}/paid_ratio_table.csv", encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["Pooled Fund / Country", "Pledged", "Paid", "Records", "Paid %"],
            [AVIA, "$2,500,000", "$1,500,000", "1", "60%"],
            ["Old Bora", "$2", "$0", "1", "0%"],
            ["TOTAL", "$2,500,002", "$1,500,000", "2", "60%"],
        ]
    with open(
        f"{out_dir}/annotated_crosswalk.csv", encoding="utf-8", newline=""
    ) as file:
        first_row = next(csv.DictReader(file))
    assert (first_row["USG paid"], first_row["2026 projects"]) == ("$1,500,000", "0")
    for (name,) in rows(result, "table_name"):
        notes = json.loads(Path(out_dir, f"{name}.notes.json").read_text())
        assert "FY2026" in notes["title"] and notes["date_note"].endswith(
            "September 30, 2026"
        )
        assert all(part in notes["source_note"] for part in ("feed", US, "2026"))
