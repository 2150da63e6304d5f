"""Data quality checks for records that the reports would drop, double-count or mismatch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions.hashing import digest_columns
from commonpot.functions.money import sum_counts, outstanding, total
from commonpot.functions.text import comparison_form, is_regional, slice_label, strip
from commonpot.operators.linking import FUND_ID, FUND_NAME, with_match_flag
from commonpot.operators.names import with_base_country, with_country, with_map_name
from commonpot.operators.scaling import checkpoint
from commonpot.operators.selection import filter_donor_all_years, filter_not_null
from commonpot.operators.spatial import (
    has_valid_coordinates,
    with_containing_polygon_names,
)
from commonpot.operators.totals import reconcile_totals, union_by_name
from commonpot.operators.versions import CONTRIBUTION_CODE
from commonpot.settings import COUNTRY_FUNDS
from commonpot.sources.shapes import parse_polygons


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, column count and nulls per column, in one scan per table."""
    return union_by_name(
        *(_profile_table(name, table) for name, table in tables.items())
    )


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    counts = table.agg(
        F.count("*").alias("row_count"),
        F.array(*(F.count(table[column]) for column in table.columns)).alias("filled"),
    )
    return counts.select(
        "row_count", F.posexplode("filled").alias("place", "filled")
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(table.columns)[F.col("place")].alias("column_name"),
        (F.col("place") + 1).alias("column_no"),
        "row_count",
        F.lit(len(table.columns)).alias("column_count"),
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )


def checked_contributions(contributions: DataFrame) -> DataFrame:
    """Add a `reasons` column listing the rules each contribution fails (empty if valid)."""
    pledged = F.col("pledge_amt")
    paid = F.col("paid_amt")
    rules = {
        "negative_amount": (pledged < 0) | (paid < 0),
        "overpaid": paid > pledged,
        "paid_before_pledge": F.col("paid_date") < F.col("pledge_date"),
    }
    required_cols = ("donor_name", "fiscal_year", FUND_ID, FUND_NAME)
    return _with_failure_reasons(contributions, CONTRIBUTION_CODE, required_cols, rules)


def checked_projects(projects: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add a `reasons` column listing the rules each project fails (empty if valid).

    Coordinates are flagged as swapped if the point is outside every country but falls inside one
    when latitude and longitude are exchanged.
    """
    polygons = checkpoint(parse_polygons(boundaries))
    swapped_coordinates = {
        "latitude": F.col("longitude"),
        "longitude": F.col("latitude"),
    }
    geocoded = projects
    for column in ("_countries", "_if_swapped"):
        geocoded = with_containing_polygon_names(
            geocoded, polygons, column
        ).withColumns(swapped_coordinates)
    is_inside, is_inside_if_swapped = (
        F.zeroifnull(F.array_size(c)) > 0 for c in ("_countries", "_if_swapped")
    )
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    rules = {
        "no_budget": F.coalesce(F.col("budget") <= 0, F.lit(True)),
        "ends_before_start": F.col("end_date") < F.col("start_date"),
        "missing_position": ~has_coordinates,
        "impossible_position": has_coordinates & ~has_valid_coordinates(),
        "swapped_position": has_valid_coordinates() & ~is_inside & is_inside_if_swapped,
    }
    required_cols = (
        "organization_name",
        "organization_type",
        "allocation_year",
        FUND_ID,
        FUND_NAME,
    )
    checked = _with_failure_reasons(geocoded, "chf_project_code", required_cols, rules)
    return checked.select(*projects.columns, "reasons")


def _with_failure_reasons(
    records: DataFrame,
    key_col: str,
    required_cols: Sequence[str],
    rules: Mapping[str, Column],
) -> DataFrame:
    """Flag missing required values, duplicate keys and rule violations. Null conditions pass."""
    duplicate_keys = (
        filter_not_null(records, key_col)
        .groupBy(key_col)
        .count()
        .where(F.col("count") > 1)
    )
    all_rules = {
        "missing_key": F.greatest(
            *(F.isnull(column) for column in (key_col, *required_cols))
        ),
        "repeated_code": F.col("_repeated"),
        **rules,
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in all_rules.items())
    )
    flagged = with_match_flag(records, duplicate_keys, [key_col], "_repeated")
    return flagged.withColumn("reasons", reasons).drop("_repeated")


def find_duplicate_project_codes(projects: DataFrame) -> DataFrame:
    """Find duplicate project codes and how much they inflate budget totals.

    Distinct versions are identified by a hash of the whole row, which avoids shuffling the long
    text columns.
    """
    key_col = "chf_project_code"
    versions = (
        filter_not_null(projects, key_col)
        .groupBy(key_col, "budget", *digest_columns(*projects.columns))
        .agg(F.count("*").alias("copies"), F.sum("budget").alias("summed"))
    )
    return (
        versions.groupBy(key_col)
        .agg(
            sum_counts("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("budget").alias("min_budget"),
            F.max("budget").alias("max_budget"),
            outstanding(F.sum("summed"), F.max("budget")).alias("excess_budget"),
        )
        .where(F.col("row_count") > 1)
    )


def find_donor_name_variants(contributions: DataFrame) -> DataFrame:
    """Find donor names that differ from the most frequent spelling only in case or whitespace.

    `caught_by_strip` indicates whether the reports' donor filter would still match the variant.
    """
    name_totals = (
        filter_not_null(contributions, "donor_name")
        .groupBy("donor_name")
        .agg(F.count("*").alias("contribution_rows"), total("paid_amt").alias("paid"))
    )
    frequency_window = Window.partitionBy(comparison_form("donor_name")).orderBy(
        F.desc("contribution_rows"), "donor_name"
    )
    return (
        name_totals.withColumn(
            "usual_name", F.first("donor_name").over(frequency_window)
        )
        .where(F.col("donor_name") != F.col("usual_name"))
        .select(
            "donor_name",
            "usual_name",
            (strip("donor_name") == strip("usual_name")).alias("caught_by_strip"),
            "contribution_rows",
            "paid",
        )
    )


def fund_names(
    contributions: DataFrame, projects: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Show how each distinct fund name in either feed is normalized for reports and maps."""

    def count_by_fund_name(feed: DataFrame, output_col: str) -> DataFrame:
        return (
            filter_not_null(feed, FUND_NAME)
            .groupBy(FUND_NAME)
            .agg(F.count("*").alias(output_col))
        )

    names = reconcile_totals(
        count_by_fund_name(contributions, "contribution_rows"),
        count_by_fund_name(projects, "project_rows"),
        [FUND_NAME],
    )
    names = with_base_country(
        with_country(names, aliases), aliases, FUND_NAME, "base_country"
    )
    for kind in ("choropleth", "boundary"):
        names = with_map_name(names, aliases, FUND_NAME, f"{kind}_name", kind=kind)
    return names.select(
        FUND_NAME,
        "country",
        "base_country",
        "choropleth_name",
        "boundary_name",
        is_regional(FUND_NAME).alias("is_regional"),
        slice_label(COUNTRY_FUNDS, FUND_NAME).alias("slice_label"),
        "contribution_rows",
        "project_rows",
    )


def link_method_gap(
    projects: DataFrame, contributions: DataFrame, donor: str
) -> DataFrame:
    """Show per year and fund whether its projects are linked to the donor by id, name or both."""
    year_col = "allocation_year"
    supported_funds = checkpoint(
        filter_donor_all_years(contributions, donor)
        .select(F.col("fiscal_year").alias(year_col), FUND_ID, FUND_NAME)
        .distinct()
    )
    funds = projects.groupBy(year_col, FUND_ID, FUND_NAME).agg(
        F.count("*").alias("project_rows"), total("budget").alias("budget_total")
    )
    funds = with_match_flag(funds, supported_funds, [year_col, FUND_ID], "by_id")
    funds = with_match_flag(funds, supported_funds, [year_col, FUND_NAME], "by_name")
    matches_id = F.col("by_id")
    matches_name = F.col("by_name")
    link_kind = (
        F.when(matches_id & matches_name, "both")
        .when(matches_id, "id_only")
        .otherwise("name_only")
    )
    return funds.where(matches_id | matches_name).select(
        year_col,
        FUND_ID,
        FUND_NAME,
        link_kind.alias("link_kind"),
        "project_rows",
        "budget_total",
    )
