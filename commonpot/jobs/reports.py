"""Publish report, chart and map tables. Downstream jobs read the releases of upstream jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from commonpot.jobs import bundles
from commonpot.jobs.methodology import (
    CROSSWALK_CAPTION,
    PAID_RATIO_CAPTION,
    SUMMARY_CAPTION,
    build_table_notes,
)
from commonpot.operators.linking import FUND_NAME, get_linked_projects
from commonpot.plans import crosswalk, funding, maps, projects, summary
from commonpot.settings import Scope
from commonpot.sinks.releases import Release, publishing, run_concurrently

CROSSWALK = "crosswalk"
PAID_RATIOS = "paid_ratios"
SUMMARY = "summary"
CHOROPLETH = "choropleth"
SHAPES = "shapes"
LABELS = "labels"

# Optional outputs alongside a job's unformatted table: a CSV export, a display table and footnotes.
CSV_TABLE = "csv"
DISPLAY = "display"
NOTES = "notes"


def publish_crosswalk(
    crosswalk_df: DataFrame, folder: str, scope: Scope, run_date: date
) -> Release:
    """Publish the annotated `crosswalk`, with its `csv`, `display` and `notes` tables."""
    notes_df = build_table_notes(
        crosswalk_df.sparkSession, CROSSWALK_CAPTION, scope, run_date
    )
    with publishing(crosswalk_df.sparkSession, folder) as draft:
        sorted_df = draft.write(CROSSWALK, crosswalk_df).orderBy("row_no")
        run_concurrently(
            draft.spark,
            partial(draft.write_csv, CSV_TABLE, sorted_df),
            partial(draft.write, DISPLAY, crosswalk.format_crosswalk(sorted_df)),
            partial(draft.write, NOTES, notes_df),
        )
    return draft


def publish_paid_ratios(
    funding_bundle: Release, folder: str, scope: Scope, run_date: date
) -> Release:
    """Publish `paid_ratios` with `display` and `notes` from the donor's funding bundle."""
    ratios_df = funding.compute_paid_ratios(
        funding_bundle.table(bundles.funding_donor_table_name(scope))
    )
    with publishing(funding_bundle.spark, folder) as draft:
        draft.write_all(
            {
                PAID_RATIOS: ratios_df,
                DISPLAY: funding.format_paid_ratios(ratios_df),
                NOTES: build_table_notes(
                    draft.spark, PAID_RATIO_CAPTION, scope, run_date
                ),
            }
        )
    return draft


def publish_charts(funding_bundle: Release, folder: str, scope: Scope) -> Release:
    """Publish the data for the three charts from the donor's funding bundle."""
    donor_df = funding_bundle.table(bundles.funding_donor_table_name(scope))
    linked_df = get_linked_projects(
        funding_bundle.table(bundles.FUNDING_PROJECTS), donor_df, scope, FUND_NAME
    )
    with publishing(funding_bundle.spark, folder) as draft:
        draft.write_all(
            {
                "funds": funding.aggregate_funding_by_fund(donor_df, scope),
                "projects": projects.list_projects(linked_df),
                "organizations": projects.get_top_organizations(linked_df),
            }
        )
    return draft


def publish_combined_summary(
    country_bundle: Release,
    global_bundle: Release,
    announcements: DataFrame,
    aliases: DataFrame,
    folder: str,
    scope: Scope,
) -> Release:
    """Publish the `summary` and its `csv` from the donor's tables in both bundles."""
    summary_df = summary.combined_summary(
        country_bundle.table(bundles.country_donor_table_name(scope)),
        global_bundle.table(bundles.global_donor_table_name(scope)),
        announcements,
        aliases,
    )
    with publishing(country_bundle.spark, folder) as draft:
        draft.write_csv(CSV_TABLE, draft.write(SUMMARY, summary_df).orderBy("row_no"))
    return draft


def publish_summary_display(
    summary_release: Release, folder: str, scope: Scope, run_date: date
) -> Release:
    """Publish the `display` and `notes` tables from the summary release."""
    formatted_df = summary.format_summary(summary_release.table(SUMMARY))
    with publishing(summary_release.spark, folder) as draft:
        notes_df = build_table_notes(draft.spark, SUMMARY_CAPTION, scope, run_date)
        draft.write_all({DISPLAY: formatted_df, NOTES: notes_df})
    return draft


def publish_choropleth(
    summary_release: Release, aliases: DataFrame, folder: str
) -> Release:
    """Publish the `choropleth` table from the summary release."""
    with publishing(summary_release.spark, folder) as draft:
        draft.write(
            CHOROPLETH, maps.build_choropleth(summary_release.table(SUMMARY), aliases)
        )
    return draft


def publish_labelled_map(
    summary_release: Release, boundaries: DataFrame, aliases: DataFrame, folder: str
) -> Release:
    """Publish all `shapes`, and `labels` for the funded ones, from the summary release."""
    shapes_df = maps.join_funds_to_boundaries(
        summary_release.table(SUMMARY), boundaries, aliases
    )
    with publishing(summary_release.spark, folder) as draft:
        draft.write(LABELS, maps.build_map_labels(draft.write(SHAPES, shapes_df)))
    return draft
