"""Report bundles: a fixed sequence of tables followed by one slice per fund or country.

Each job reads the downloaded files once, loads them into the bundle's raw tables, and derives the
other tables from those. The `contents` table lists all tables and slices in display order, with row
counts and totals computed from the written data; `quarantine` holds input that failed to load.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.functions.money import total
from commonpot.jobs import exports, methodology
from commonpot.jobs.methodology import Provenance
from commonpot.operators.linking import FUND_ID, FUND_NAME
from commonpot.operators.names import with_country
from commonpot.operators.scaling import broadcast_if_small, checkpoint
from commonpot.operators.selection import (
    filter_donor_year,
    filter_global_donor_year,
    filter_feed_year,
)
from commonpot.operators.totals import union_by_name
from commonpot.plans import crosswalk, funding, global_fund
from commonpot.schemas import MONEY_TOTAL_TYPE
from commonpot.settings import Scope
from commonpot.sinks.quarantine import RawTable, append_mixed_entries
from commonpot.sinks.releases import DraftRelease, Release, publishing, run_concurrently
from commonpot.sources import csv_feed, xml_feed
from commonpot.sources.downloads import CONTRIBUTION, PROJECT

CONTENTS = "contents"

# The raw tables of the country-fund bundle, the donor's funding bundle and the global-fund bundle.
COUNTRY_PROJECTS = "02_RAW_ProjectSummary"
COUNTRY_CONTRIBUTIONS = "03_RAW_Contribution"
FUNDING_PROJECTS = "RAW_CBPF_ProjectSummary"
FUNDING_CONTRIBUTIONS = "RAW_CBPF_Contribution"
GLOBAL_CONTRIBUTIONS = "02_RAW_CERF_Contributions"
GLOBAL_PROJECTS = "03_RAW_CERF_Projects"

_YEAR_COLUMNS = {PROJECT: "allocation_year", CONTRIBUTION: "fiscal_year"}

# Maps each table name to (DataFrame, amount column to sum), in display order.
_TableSpecs = Mapping[str, tuple[DataFrame, str | None]]


def country_donor_table_name(scope: Scope) -> str:
    """Return the name of the donor contributions table in the country-fund bundle."""
    return f"04_{scope.donor_label}_Contrib_{scope.year}"


def funding_donor_table_name(scope: Scope) -> str:
    """Return the name of the donor contributions table in the donor's funding bundle."""
    return f"{scope.donor_label}_CBPF_Contrib_{scope.year}"


def global_donor_table_name(scope: Scope) -> str:
    """Return the name of the donor contributions table in the global-fund bundle."""
    return f"04_{scope.donor_label}_CERF_Contrib_{scope.year}"


def publish_country_fund_bundle(
    downloads: DataFrame,
    announcements: DataFrame,
    aliases: DataFrame,
    folder: str,
    scope: Scope,
    provenance: Provenance,
    time_formats: Sequence[str] = (),
) -> Release:
    """Publish raw tables, donor rows, the crosswalk and slices by fund id from CSV files."""
    alias_lookup = broadcast_if_small(aliases)
    entries = with_country(
        csv_feed.mixed_entries(downloads, time_formats), alias_lookup
    )
    raw_specs = _build_raw_table_specs(
        {PROJECT: COUNTRY_PROJECTS, CONTRIBUTION: COUNTRY_CONTRIBUTIONS}, "country"
    )
    with publishing(downloads.sparkSession, folder) as draft:
        projects, contributions = append_mixed_entries(draft, entries, raw_specs)
        methodology_df = methodology.build_country_fund_methodology(
            announcements, scope, provenance
        )
        crosswalk_df = crosswalk.country_crosswalk(
            contributions, projects, announcements, aliases, scope
        )
        tables = {
            "01_Methodology": (methodology_df, None),
            COUNTRY_PROJECTS: (projects, "budget"),
            COUNTRY_CONTRIBUTIONS: (contributions, "paid_amt"),
            country_donor_table_name(scope): (
                filter_donor_year(contributions, scope),
                "paid_amt",
            ),
            f"05_{scope.donor_label}_Country_Crosswalk": (crosswalk_df, "paid"),
        }
        add_slices = partial(
            exports.add_fund_id_slices, draft, projects, contributions, scope
        )
        _finalize_bundle(draft, tables, add_slices, FUND_ID)
    return draft


def publish_donor_funding_bundle(
    downloads: DataFrame,
    folder: str,
    scope: Scope,
    provenance: Provenance,
    time_formats: Sequence[str] = (),
) -> Release:
    """Publish funding by fund, raw tables, donor rows and slices by fund name from CSV files."""
    entries = csv_feed.mixed_entries(downloads, time_formats)
    raw_specs = _build_raw_table_specs(
        {PROJECT: FUNDING_PROJECTS, CONTRIBUTION: FUNDING_CONTRIBUTIONS}
    )
    with publishing(downloads.sparkSession, folder) as draft:
        projects, contributions = append_mixed_entries(draft, entries, raw_specs)
        methodology_df = methodology.build_donor_funding_methodology(
            draft.spark, scope, provenance
        )
        tables = {
            "README_Methodology": (methodology_df, None),
            "Funding": (
                funding.aggregate_funding_by_fund(contributions, scope),
                "paid_amt",
            ),
            FUNDING_PROJECTS: (projects, "budget"),
            FUNDING_CONTRIBUTIONS: (contributions, "paid_amt"),
            funding_donor_table_name(scope): (
                filter_donor_year(contributions, scope),
                "paid_amt",
            ),
        }
        add_slices = partial(
            exports.add_fund_name_slices, draft, projects, contributions, scope
        )
        _finalize_bundle(draft, tables, add_slices, FUND_NAME)
    return draft


def publish_global_fund_bundle(
    downloads: DataFrame,
    folder: str,
    scope: Scope,
    provenance: Provenance,
    time_formats: Sequence[str] = (),
) -> Release:
    """Publish validation checks, records, summaries and country slices from one year of XML."""
    entries = xml_feed.mixed_entries(
        filter_feed_year(downloads, scope.year), time_formats
    )
    raw_specs = {
        CONTRIBUTION: RawTable(GLOBAL_CONTRIBUTIONS, xml_feed.COLUMNS[CONTRIBUTION]),
        PROJECT: RawTable(GLOBAL_PROJECTS, xml_feed.COLUMNS[PROJECT]),
    }
    with publishing(downloads.sparkSession, folder) as draft:
        contributions, projects = append_mixed_entries(draft, entries, raw_specs)
        validation_df = global_fund.compute_validation_metrics(
            contributions, projects, scope
        )
        methodology_df = methodology.build_global_fund_methodology(
            draft.spark, scope, provenance
        )
        donor_df = filter_global_donor_year(contributions, scope)
        get_summary = partial(
            global_fund.one_summary,
            checkpoint(global_fund.build_approval_summaries(projects)),
        )
        tables = {
            "00_Validation_Checks": (validation_df, None),
            "01_Methodology": (methodology_df, None),
            GLOBAL_CONTRIBUTIONS: (contributions, "received_amount_usd"),
            GLOBAL_PROJECTS: (projects, "total_amount_approved"),
            global_donor_table_name(scope): (donor_df, "received_amount_usd"),
            f"05_{scope.donor_label}_CERF_Summary": (
                global_fund.compute_donor_metrics(donor_df, scope),
                None,
            ),
            "06_Country_Summary": (get_summary("country"), "total_approved"),
            "07_Agency_Summary": (get_summary("agency"), "total_approved"),
            "08_Sector_Summary": (get_summary("sector"), "total_approved"),
            "09_Window_Summary": (get_summary("window"), "total_approved"),
        }
        add_slices = partial(exports.add_country_slices, draft, projects)
        _finalize_bundle(draft, tables, add_slices, "country_name")
    return draft


def _build_raw_table_specs(
    table_names: Mapping[str, str], *extra_columns: str
) -> dict[str, RawTable]:
    """Build raw table specs for the CSV feeds, partitioned by year since they span many years."""
    return {
        feed: RawTable(
            name, (*csv_feed.COLUMNS[feed], *extra_columns), _YEAR_COLUMNS[feed]
        )
        for feed, name in table_names.items()
    }


def _finalize_bundle(
    draft: DraftRelease,
    tables: _TableSpecs,
    add_slices: Callable[[], DataFrame],
    slice_key: str,
) -> None:
    """Write the remaining tables and the slices concurrently, then write the `contents` table."""
    slice_index, table_stats = run_concurrently(
        draft.spark, add_slices, partial(_write_missing_tables, draft, tables)
    )
    slice_stats = slice_index.select(
        (F.col("slice_no") + len(tables)).alias("table_no"),
        F.col("slice_label").alias("table_name"),
        slice_key,
        "row_count",
        "amount_total",
    )
    draft.write(CONTENTS, union_by_name(slice_stats, table_stats).orderBy("table_no"))


def _write_missing_tables(draft: DraftRelease, tables: _TableSpecs) -> DataFrame:
    """Write tables missing from the draft, then read all back and return row counts and totals."""
    draft.write_all(
        {name: df for name, (df, _) in tables.items() if name not in draft.tables}
    )
    table_stats = (
        draft.table(name).agg(
            F.lit(table_no).alias("table_no"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                total(amount_col) if amount_col else F.lit(None).cast(MONEY_TOTAL_TYPE)
            ).alias("amount_total"),
        )
        for table_no, (name, (_, amount_col)) in enumerate(tables.items(), start=1)
    )
    return checkpoint(union_by_name(*table_stats))
