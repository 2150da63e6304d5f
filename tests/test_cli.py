"""Test the CLI commands end to end, from input directories to published tables."""

from datetime import datetime
from pathlib import Path

import pytest

from commonpot.cli import main
from commonpot.jobs import maintenance, reports
from commonpot.queries import catalog
from commonpot.sinks.releases import get_current_release
from tests.helpers import group_records, rows, stored, write_tables
from tests.plain_feeds import records, xml_files


@pytest.fixture(scope="module")
def saved(awkward, tmp_path_factory) -> Path:
    """Write successful downloads to one directory per format and feed, and return the root."""
    root = tmp_path_factory.mktemp("saved")
    for file_format, table_name in (
        ("csv", "fund_feed_files"),
        ("xml", "global_feed_files"),
    ):
        for download in stored(awkward, table_name):
            if download["http_status"] == 200:
                path = (
                    root
                    / file_format
                    / download["feed"]
                    / f"{download['file_id']}.{file_format}"
                )
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes((download["body"] or "").encode())
    return root


def run(command: str) -> None:
    main(command.split())


def test_builds_bundles_reports_and_map_from_feed_files(spark, awkward, saved, out_dir):
    donor_args = "--donor Elan --donor-label ELN"
    common_args = f"{donor_args} --run-time 2026-10-05T14:30"
    csv_args = (
        f"--contributions {saved}/csv/contribution --projects {saved}/csv/project"
    )
    xml_args = csv_args.replace("/csv/", "/xml/")
    run(
        f"country-bundle {csv_args} --lookups {awkward} --out {out_dir}/country {common_args}"
    )
    run(f"funding-bundle {csv_args} --out {out_dir}/funding {common_args}")
    run(f"global-bundle {xml_args} --out {out_dir}/global {common_args}")
    run(
        f"paid-ratios --funding-bundle {out_dir}/funding --out {out_dir}/ratios {common_args}"
    )
    run(
        f"charts --funding-bundle {out_dir}/funding --out {out_dir}/charts {donor_args}"
    )
    run(
        f"summary --country-bundle {out_dir}/country --global-bundle {out_dir}/global "
        f"--lookups {awkward} --boundaries {awkward}/boundaries.parquet --out {out_dir} {common_args}"
    )

    ratios_release = get_current_release(spark, f"{out_dir}/ratios")
    *fund_rows, _ = rows(
        ratios_release.table(reports.PAID_RATIOS),
        "row_no",
        "pooled_fund_name",
        "paid_amt",
    )
    summary_df = get_current_release(spark, f"{out_dir}/summary").table(reports.SUMMARY)
    assert fund_rows
    assert {row[1:] for row in fund_rows} < set(rows(summary_df, "fund", "paid"))
    assert ("October 05, 2026",) in rows(
        ratios_release.table(reports.NOTES), "item_value"
    )
    assert (
        not get_current_release(spark, f"{out_dir}/map").table(reports.LABELS).isEmpty()
    )
    charts_release, funding_release = (
        get_current_release(spark, f"{out_dir}/{job}") for job in ("charts", "funding")
    )
    assert rows(charts_release.table("funds")) == rows(funding_release.table("Funding"))


def test_crosswalk_requires_only_contribution_and_project_feeds(
    spark, tmp_path, out_dir
):
    # The countries are real; the contributions and projects are synthetic test data.
    feeds = {
        "contributions": [
            "ContributionCode,DonorName,FiscalYear,PooledFundId,PooledFundName,PledgeAmt,PaidAmt,"
            "PledgeDate,PaidDate",
            "C1,United States,2026,1,Burma,30,30,3/9/2026",
            'C2,United States,2026,2,"Congo, Democratic Republic of the",25,20',
            "C3,United States,2026,3,Haiti (RhPF-LAC),10,10",
        ],
        "projects": [
            "ChfProjectCode,AllocationYear,PooledFundId,PooledFundName,Budget,OrganizationName,"
            "OrganizationType,ProjectTitle,ProjectStatus",
            "P1,2026,1,Burma,7",
            "P2,2026,3,Haiti,9",
        ],
    }
    for feed, lines in feeds.items():
        (tmp_path / f"{feed}.csv").write_text("\n".join(lines))
    feed_args = " ".join(f"--{feed} {tmp_path}/{feed}.csv" for feed in feeds)
    run(f"country-bundle {feed_args} --out {out_dir}/bundle --time-formats M/d/yyyy")
    run(f"crosswalk --country-bundle {out_dir}/bundle --out {out_dir}")

    crosswalk_df = get_current_release(spark, out_dir).table(reports.CROSSWALK)
    lines = rows(
        crosswalk_df,
        "row_no",
        "country",
        "in_first",
        "in_second",
        "project_count",
        "notes",
    )
    assert lines[:3] == [
        (1, "Myanmar", "✓", "✓", 1, "The second announcement calls it Burma."),
        (2, "DRC", "✓", "✓", 0, ""),
        (3, "Haiti", "✓", "✓", 0, "Served by a regional fund."),
    ]
    assert lines[-1] == (22, "TOTAL", "17 countries", "21 countries", 1, "")
    bundle = get_current_release(spark, f"{out_dir}/bundle")
    crosswalk_by_id_df = bundle.table("05_USG_Country_Crosswalk")
    assert ("Haiti", 1) in rows(crosswalk_by_id_df, "country", "project_count")
    assert (datetime(2026, 3, 9),) in rows(
        bundle.table("04_USG_Contrib_2026"), "pledge_date"
    )


def test_queries_can_be_listed_run_and_shown(spark, awkward, out_dir, capsys):
    run("queries")
    assert set(catalog()) <= set(capsys.readouterr().out.splitlines())

    filter_args = "--donor Elan --year 2025"
    run(
        f"query donor_contribution_listing --tables {awkward} {filter_args} --out {out_dir}"
    )
    listing_df = get_current_release(spark, out_dir).table("donor_contribution_listing")
    contributions = group_records(
        stored(awkward, "fund_contributions"), "donor_name", "fiscal_year"
    )
    assert listing_df.count() == len(contributions["Elan", 2025])

    capsys.readouterr()
    run(f"show {out_dir}")
    assert capsys.readouterr().out.startswith(f"donor_contribution_listing\t{out_dir}/")


def test_refresh_resumes_by_run_id(spark, awkward, out_dir):
    command = f"refresh --tables {awkward} --out {out_dir} --run-id monday"
    run(f"{command} --hold-at map_table")
    run(command)
    stages = ("combined_summary", "map_table")
    attempts = [
        get_current_release(spark, f"{out_dir}/{stage}").details["attempt_no"]
        for stage in stages
    ]
    assert attempts == [1, 2]


def test_merge_updates_preserves_previously_merged_records(spark, tmp_path, out_dir):
    for update_id in (1, 2):
        update = {
            "update_id": update_id,
            "contribution_code": f"C{update_id}",
            "changed_at": datetime(2026, 10, update_id),
            "withdrawn": False,
        }
        data_dir = write_tables(
            tmp_path / f"day-{update_id}", contribution_updates=[update]
        )
        run(f"merge-updates --tables {data_dir} --out {out_dir}")
    merged_df = maintenance.read_current_contributions(
        get_current_release(spark, out_dir)
    )
    assert rows(merged_df, "contribution_code") == [("C1",), ("C2",)]


def test_reload_year_preserves_previously_reloaded_years(
    spark, awkward, saved, out_dir
):
    command = (
        f"reload-year --projects {saved}/xml/project --tables {awkward} --out {out_dir}"
    )
    for year in (2025, 2027):
        run(f"{command} --year {year}")
    years_df = maintenance.summarize_stored_years(get_current_release(spark, out_dir))
    row_count = len(records(xml_files(awkward), "project"))
    assert rows(years_df.where("reloaded"), "feed_year", "row_count") == [
        (2025, row_count),
        (2027, row_count),
    ]
