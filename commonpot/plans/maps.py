"""Datasets for map visualizations. Rendering is left to a plotting tool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.functions.display import millions
from commonpot.functions.money import sum_counts, total
from commonpot.operators.layout import over_all_rows
from commonpot.operators.linking import FUND_NAME
from commonpot.operators.names import with_country, with_map_name
from commonpot.operators.scaling import checkpoint
from commonpot.operators.selection import filter_not_null
from commonpot.operators.spatial import (
    has_valid_coordinates,
    with_containing_polygon_names,
)
from commonpot.operators.spelling import find_nearest_names
from commonpot.operators.totals import union_by_name
from commonpot.schemas import MONEY_TOTAL_TYPE
from commonpot.settings import GLOBAL_FUND, TOTAL
from commonpot.sources.shapes import parse_polygons


def filter_mappable_funds(summary: DataFrame) -> DataFrame:
    """Drop the combined summary's total and global fund rows, which have no single country."""
    return summary.where(
        F.col("fund").isNull() | ~F.col("fund").isin(TOTAL, GLOBAL_FUND)
    )


def build_choropleth(summary: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map funds to choropleth country names without aggregating funds in the same country."""
    funds = with_map_name(
        filter_mappable_funds(summary), aliases, "fund", "country", kind="choropleth"
    )
    return funds.select("country", "fund", "pledged", "paid", "outstanding", "records")


def join_funds_to_boundaries(
    summary: DataFrame, boundaries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Left-join boundaries to funds on boundary name, leaving geometries unchanged."""
    funds = with_map_name(
        filter_mappable_funds(summary),
        aliases,
        "fund",
        "boundary_name",
        kind="boundary",
    ).select("boundary_name", "fund", "paid", "pledged")
    return boundaries.join(funds, "boundary_name", "left")


def build_map_labels(boundaries: DataFrame) -> DataFrame:
    """Build labels and the colour scale maximum for funded rows of `join_funds_to_boundaries`."""
    label = F.concat_ws(
        "\n",
        "fund",
        F.concat(millions("paid"), F.lit(" paid")),
        F.concat(millions("pledged"), F.lit(" pledged")),
    )
    return (
        filter_not_null(boundaries, "paid")
        .select("boundary_name", "fund", "paid", "pledged", label.alias("label_text"))
        .withColumn("scale_max", over_all_rows(F.max("paid")))
        .withColumn("scale_label", millions("scale_max", group_digits=True))
    )


def find_unmapped_funds(
    contributions: DataFrame, boundaries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Find funds with no matching boundary and suggest the closest name by edit distance."""
    boundary_names = boundaries.select(F.col("boundary_name").alias("nearest_boundary"))
    funds = (
        filter_not_null(contributions, FUND_NAME)
        .groupBy(FUND_NAME)
        .agg(F.count("*").alias("contribution_rows"), total("paid_amt").alias("paid"))
    )
    unmapped = checkpoint(
        with_map_name(funds, aliases, FUND_NAME, "map_name", kind="boundary").join(
            boundary_names.toDF("map_name"), "map_name", "left_anti"
        )
    )
    suggestions = find_nearest_names(unmapped.select("map_name"), boundary_names)
    return unmapped.join(suggestions, "map_name", "left").select(
        FUND_NAME,
        "map_name",
        "contribution_rows",
        "paid",
        "nearest_boundary",
        "edit_distance",
    )


def projects_by_boundary(projects: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Aggregate projects by the boundary that contains their coordinates.

    `placement` is `inside`, `outside` or `no_position`. Where boundaries overlap, a project is
    counted once per boundary name.
    """
    located_projects = with_containing_polygon_names(
        projects, parse_polygons(boundaries), "names"
    )
    placement = (
        F.when(F.col("name").isNotNull(), "inside")
        .when(has_valid_coordinates(), "outside")
        .otherwise("no_position")
    )
    return (
        located_projects.withColumn("name", F.explode_outer("names"))
        .groupBy(
            placement.alias("placement"),
            F.coalesce("name", F.lit("")).alias("boundary_name"),
        )
        .agg(
            F.count("*").alias("project_rows"),
            total("budget").alias("total_budget"),
            sum_counts("beneficiaries").alias("beneficiaries"),
        )
    )


def compute_country_totals(
    projects: DataFrame, global_projects: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Aggregate country fund budgets and global fund allocations by year and country."""
    fund_budgets = (
        filter_not_null(projects, "allocation_year")
        .groupBy(
            F.col("allocation_year").alias("report_year"),
            F.col(FUND_NAME).alias("name"),
        )
        .agg(
            F.count("chf_project_code").alias("fund_count"),
            total("budget").alias("budget"),
        )
    )
    global_approvals = (
        filter_not_null(global_projects, "feed_year")
        .groupBy(
            F.col("feed_year").alias("report_year"), F.col("country_name").alias("name")
        )
        .agg(
            F.count("project_id").alias("global_count"),
            total("total_amount_approved").alias("approved"),
        )
    )
    total_approved = (F.col("fund_budget") + F.col("global_approved")).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        with_country(union_by_name(fund_budgets, global_approvals), aliases, "name")
        .groupBy("report_year", "country")
        .agg(
            sum_counts("fund_count").alias("fund_project_count"),
            total("budget").alias("fund_budget"),
            sum_counts("global_count").alias("global_project_count"),
            total("approved").alias("global_approved"),
        )
        .withColumn("total_approved", total_approved)
    )
