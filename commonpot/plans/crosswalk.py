"""Crosswalk reports comparing announcements, payments and approved projects by country.

The two crosswalks have similar schemas but different semantics:

=======================  =========================  ===========================
                         `country_crosswalk`  `build_annotated_crosswalk`
=======================  =========================  ===========================
project join key         fund ID                    raw fund name
a country is present if  it has a pledge            it has any contribution row
if never announced       its flags are null         its flags are unchecked
=======================  =========================  ===========================
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions.display import (
    CHECK_MARK,
    format_count,
    dollars,
    format_thousands,
    format_flag,
)
from commonpot.functions.money import sum_counts, total
from commonpot.functions.text import concat_distinct_names
from commonpot.operators.announcements import (
    FIRST_ANNOUNCEMENT,
    SECOND_ANNOUNCEMENT,
    get_announced_countries,
    announcement_flag_aggs,
)
from commonpot.operators.layout import with_row_number, append_total_row
from commonpot.operators.linking import FUND_ID, FUND_NAME, get_distinct_keys
from commonpot.operators.names import with_country
from commonpot.operators.scaling import checkpoint, prepare_lookup, cross_join_blocks
from commonpot.operators.selection import (
    filter_donor_year,
    filter_not_null,
    filter_allocation_year,
    with_donor,
)
from commonpot.operators.totals import funding_aggs, project_aggs, union_by_name
from commonpot.settings import Scope

MEASURES = ["pledged", "paid", "contribution_rows", "project_count", "project_budget"]

# Maps each checkmark column of the annotated crosswalk to the label for its count in the total row.
_CHECKMARK_COLUMNS = {
    "in_first": "countries",
    "in_second": "countries",
    "in_feed": "funds",
}


def country_crosswalk(
    contributions: DataFrame,
    projects: DataFrame,
    announcements: DataFrame,
    aliases: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Compare the announced countries with the donor's contributions and its funds' projects.

    Returns one row per announced or funded country. Projects are joined on fund ID and attributed
    to the country derived from their own fund name. `appears` is true if `pledged` is positive.
    """
    countries = _aggregate_by_country(
        contributions, projects, announcements, aliases, scope, FUND_ID
    )
    crosswalk_df = countries.select(
        "country",
        "in_first",
        "in_second",
        "fund_names",
        *MEASURES,
        (F.col("pledged") > 0).alias("appears"),
    )
    return with_row_number(crosswalk_df, F.desc("appears"), F.desc("paid"), "country")


def build_annotated_crosswalk(
    contributions: DataFrame,
    projects: DataFrame,
    announcements: DataFrame,
    aliases: DataFrame,
    note_rules: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Build the display crosswalk, joined on fund name, with checkmarks, notes and a total row."""
    countries = _aggregate_by_country(
        contributions, projects, announcements, aliases, scope, FUND_NAME
    )
    annotated_df = with_notes(countries, note_rules).withColumn(
        "in_feed", F.col("fund_names").isNotNull()
    )
    crosswalk_df = with_row_number(
        annotated_df, F.desc("in_feed"), F.desc("paid"), "country"
    ).select(
        "row_no",
        "country",
        *(format_flag(flag).alias(flag) for flag in _CHECKMARK_COLUMNS),
        "pledged",
        "paid",
        "contribution_rows",
        "fund_names",
        "project_count",
        "project_budget",
        "notes",
    )
    checkmark_counts = {
        flag: format_count(F.count_if(F.col(flag) == CHECK_MARK), label)
        for flag, label in _CHECKMARK_COLUMNS.items()
    }
    blank_cols = {"fund_names": F.lit(""), "notes": F.lit("")}
    return append_total_row(
        crosswalk_df, "country", MEASURES, checkmark_counts | blank_cols
    )


def format_crosswalk(crosswalk_df: DataFrame) -> DataFrame:
    """Format annotated crosswalk amounts as whole dollars and counts with thousands separators."""
    amounts = {
        column: dollars(column) for column in ("pledged", "paid", "project_budget")
    }
    counts = {
        column: format_thousands(column)
        for column in ("contribution_rows", "project_count")
    }
    return crosswalk_df.withColumns(amounts | counts)


def with_notes(countries: DataFrame, note_rules: DataFrame) -> DataFrame:
    """Add `notes` from the matching rule with the highest `rule_id`, or an empty string if none.

    Depending on `match_on`, a rule matches if `country` equals its text or `fund_names` contains it.
    """

    def matches_rule(rule: Column) -> Column:
        return (
            (rule.match_on == "country") & (F.col("country") == rule.match_text)
        ) | (
            (rule.match_on == "fund_names")
            & F.col("fund_names").contains(rule.match_text)
        )

    rules = note_rules.select("rule_id", "match_on", "match_text", "note")
    last_match = F.max(F.array_max(F.filter("rules", matches_rule)))
    return (
        cross_join_blocks(countries, rules, "rules")
        .groupBy(*countries.columns)
        .agg(F.coalesce(last_match.note, F.lit("")).alias("notes"))
    )


def announcement_changes(
    announcements: DataFrame, contributions: DataFrame, aliases: DataFrame, scope: Scope
) -> DataFrame:
    """Classify countries as retained, added or dropped by the second announcement.

    Each row includes the donor's totals for the year and the amount paid on or after the country's
    first announcement date. Undated payments count toward `paid` but not `paid_since`.
    """
    announced_countries = (
        announcements.where(
            F.col("announcement").isin(FIRST_ANNOUNCEMENT, SECOND_ANNOUNCEMENT)
        )
        .groupBy("country")
        .agg(
            *announcement_flag_aggs(),
            F.min("announcement_date").alias("first_announced"),
        )
        .withColumn(
            "change_kind",
            F.when(~F.col("in_first"), "added")
            .when(~F.col("in_second"), "dropped")
            .otherwise("retained"),
        )
    )
    daily_funding = (
        filter_not_null(filter_donor_year(contributions, scope), FUND_NAME)
        .groupBy(FUND_NAME, F.col("paid_date").cast("date").alias("paid_day"))
        .agg(
            *funding_aggs(),
            F.min(F.when(F.col("paid_amt") > 0, F.col("paid_date"))).alias(
                "first_paid"
            ),
        )
    )
    since_announcement = F.col("paid_day") >= F.col("first_announced")
    return (
        announced_countries.join(
            with_country(daily_funding, aliases), "country", "left"
        )
        .groupBy("country", "change_kind", "first_announced")
        .agg(
            total("pledged").alias("pledged"),
            total("paid").alias("paid"),
            total(F.when(since_announcement, F.col("paid"))).alias("paid_since"),
            F.min(F.when(since_announcement, F.col("first_paid"))).alias(
                "first_paid_since"
            ),
        )
    )


def donor_country_year_totals(
    contributions: DataFrame, projects: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute the crosswalk measures for all donors and years, joining projects on fund ID.

    Projects are pre-aggregated by fund, so each of a large fund's many donors joins to a few
    aggregate rows instead of every project.
    """
    funding_keys = ["donor", "fiscal_year", FUND_ID]
    grain = ["donor", "fiscal_year", "country"]
    funding_totals = checkpoint(
        filter_not_null(with_donor(contributions), *funding_keys)
        .groupBy(*funding_keys, FUND_NAME)
        .agg(*funding_aggs())
    )
    project_totals = (
        filter_not_null(projects, "allocation_year", FUND_ID)
        .groupBy(F.col("allocation_year").alias("fiscal_year"), FUND_ID, FUND_NAME)
        .agg(*project_aggs())
    )
    donor_projects = get_distinct_keys(funding_totals, *funding_keys).join(
        prepare_lookup(with_country(project_totals, aliases)), ["fiscal_year", FUND_ID]
    )
    donor_funding = with_country(filter_not_null(funding_totals, FUND_NAME), aliases)
    return (
        union_by_name(
            donor_funding.withColumn("funded_name", F.col(FUND_NAME)), donor_projects
        )
        .groupBy(*grain)
        .agg(*_country_aggs())
        .where(F.col("fund_names").isNotNull())
    )


def _aggregate_by_country(
    contributions: DataFrame,
    projects: DataFrame,
    announcements: DataFrame,
    aliases: DataFrame,
    scope: Scope,
    join_key: str,
) -> DataFrame:
    """Aggregate the donor's contributions and matching projects by announced or funded country.

    Each feed is scanned once and pre-aggregated by fund. A union followed by a window over
    `join_key` acts as a semi join; when joining on fund name, null names match each other.
    A contribution with a null fund name matches projects but is excluded from the funding totals.
    """
    funding_totals = (
        filter_donor_year(contributions, scope)
        .groupBy(FUND_ID, FUND_NAME)
        .agg(*funding_aggs())
    )
    if join_key == FUND_ID:
        funding_totals = filter_not_null(funding_totals, FUND_ID)
    project_totals = (
        filter_allocation_year(projects, scope.year)
        .groupBy(FUND_ID, FUND_NAME)
        .agg(*project_aggs())
    )
    is_funding_row = F.col("pledged").isNotNull()
    funds = (
        union_by_name(
            funding_totals.withColumn("funded_name", F.col(FUND_NAME)), project_totals
        )
        .withColumn(
            "supported", F.bool_or(is_funding_row).over(Window.partitionBy(join_key))
        )
        .where(
            F.col("supported") & (~is_funding_row | F.col("funded_name").isNotNull())
        )
    )
    countries = with_country(funds, aliases).groupBy("country").agg(*_country_aggs())
    return (
        countries.join(get_announced_countries(announcements), "country", "full")
        .where(F.col("fund_names").isNotNull() | F.col("in_first").isNotNull())
        .fillna(0, MEASURES)
    )


def _country_aggs() -> list[Column]:
    """Roll up fund totals to country level. `fund_names` is null for unfunded countries."""
    return [
        concat_distinct_names("funded_name").alias("fund_names"),
        total("pledged").alias("pledged"),
        total("paid").alias("paid"),
        sum_counts("contribution_rows").alias("contribution_rows"),
        sum_counts("project_count").alias("project_count"),
        total("project_budget").alias("project_budget"),
    ]
