"""Project exports: partitioned by fund or country, or the full feed as CSV.

A partitioned export publishes two tables. `slices` holds the rows. `slice_index` is built from the
written data and lists each slice's key, number, label, folder (`slice`), row count and total.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions.money import total
from commonpot.functions.text import slice_label
from commonpot.operators.layout import with_row_number
from commonpot.operators.linking import (
    FUND_ID,
    FUND_NAME,
    get_linked_projects,
    semi_join,
    get_supported_funds,
)
from commonpot.operators.names import with_country
from commonpot.operators.scaling import broadcast_if_small, checkpoint, repartition_scan
from commonpot.operators.selection import filter_feed_year, filter_allocation_year
from commonpot.settings import COUNTRY_FUNDS, GLOBAL_FUND, Scope
from commonpot.sinks.releases import DraftRelease, Release, publishing
from commonpot.sinks.slices import SLICE_COLUMN, write_slices

SLICES = "slices"
SLICE_INDEX = "slice_index"
PROJECTS_CSV = "projects"


def export_by_fund_id(
    projects: DataFrame, contributions: DataFrame, folder: str, scope: Scope
) -> Release:
    """Publish the report year's projects for each supported fund, joined on fund id."""
    with publishing(projects.sparkSession, folder) as draft:
        add_fund_id_slices(draft, projects, contributions, scope)
    return draft


def export_by_fund_name(
    projects: DataFrame, contributions: DataFrame, folder: str, scope: Scope
) -> Release:
    """Publish the report year's projects for each fund the donor paid into, joined on fund name."""
    with publishing(projects.sparkSession, folder) as draft:
        add_fund_name_slices(draft, projects, contributions, scope)
    return draft


def export_by_country(global_projects: DataFrame, folder: str, year: int) -> Release:
    """Publish one year of global-fund projects, partitioned by country."""
    with publishing(global_projects.sparkSession, folder) as draft:
        add_country_slices(draft, filter_feed_year(global_projects, year))
    return draft


def export_csv(projects: DataFrame, aliases: DataFrame, folder: str) -> Release:
    """Publish all projects, enriched with their fund's country, as the CSV table `projects`."""
    with publishing(projects.sparkSession, folder) as draft:
        draft.write_csv(
            PROJECTS_CSV,
            with_country(repartition_scan(projects), broadcast_if_small(aliases)),
        )
    return draft


def add_fund_id_slices(
    draft: DraftRelease, projects: DataFrame, contributions: DataFrame, scope: Scope
) -> DataFrame:
    """Write one slice per supported fund id that has projects, and return the slice index.

    Each label uses the lexicographically first fund name in the slice, falling back to the fund id.
    """
    slices_df = write_slices(
        draft, SLICES, get_linked_projects(projects, contributions, scope), FUND_ID
    )
    label_name = F.coalesce(F.min(FUND_NAME), F.col(FUND_ID).cast("string"))
    slice_index = slices_df.groupBy(FUND_ID, SLICE_COLUMN).agg(
        slice_label(COUNTRY_FUNDS, label_name).alias("slice_label"),
        F.count("*").alias("row_count"),
        total("budget").alias("amount_total"),
    )
    return draft.write(
        SLICE_INDEX, with_row_number(slice_index, FUND_ID, column="slice_no")
    )


def add_fund_name_slices(
    draft: DraftRelease, projects: DataFrame, contributions: DataFrame, scope: Scope
) -> DataFrame:
    """Write one slice per supported fund name, and return the index, including empty slices."""
    fund_names = checkpoint(get_supported_funds(contributions, scope, FUND_NAME))
    linked_projects = semi_join(
        filter_allocation_year(projects, scope.year), broadcast_if_small(fund_names)
    )
    slice_stats = (
        write_slices(draft, SLICES, linked_projects, FUND_NAME)
        .groupBy(FUND_NAME, SLICE_COLUMN)
        .agg(F.count("*").alias("row_count"), total("budget").alias("amount_total"))
    )
    slice_index = (
        fund_names.join(slice_stats, FUND_NAME, "left")
        .fillna(0, ["row_count", "amount_total"])
        .withColumn("slice_label", slice_label(COUNTRY_FUNDS, FUND_NAME, clean=False))
    )
    return draft.write(
        SLICE_INDEX, with_row_number(slice_index, FUND_NAME, column="slice_no")
    )


def add_country_slices(draft: DraftRelease, global_projects: DataFrame) -> DataFrame:
    """Write one slice per raw country name, and return the index with duplicate labels flagged."""
    country_col = "country_name"
    slice_index = (
        write_slices(draft, SLICES, global_projects, country_col)
        .groupBy(country_col, SLICE_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            total("total_amount_approved").alias("amount_total"),
        )
        .withColumn("slice_label", slice_label(GLOBAL_FUND, country_col))
    )
    is_duplicate_label = F.count("slice_no").over(Window.partitionBy("slice_label")) > 1
    numbered_index = with_row_number(slice_index, country_col, column="slice_no")
    return draft.write(
        SLICE_INDEX, numbered_index.withColumn("label_shared", is_duplicate_label)
    )
