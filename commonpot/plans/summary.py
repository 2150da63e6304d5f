"""Summaries of the donor's funding across both mechanisms: country funds and the global fund.

These plans expect inputs already filtered to the donor and year, with global-fund contributions
flattened, because that is how the published bundles store them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.functions.display import (
    CROSS_MARK,
    coverage_label,
    dollars,
    format_thousands,
    format_flag,
)
from commonpot.functions.money import outstanding, total
from commonpot.operators.announcements import (
    get_announced_countries,
    with_announcement_flags,
)
from commonpot.operators.layout import with_row_number, append_total_row
from commonpot.operators.linking import FUND_NAME
from commonpot.operators.names import with_base_country
from commonpot.operators.totals import aggregate_funding, union_by_name
from commonpot.settings import COUNTRY_FUNDS, GLOBAL_FUND

AMOUNT_COLUMNS = ["pledged", "paid", "outstanding"]
FLAG_COLUMNS = ["in_first", "in_second"]


def combined_summary(
    donor_contributions: DataFrame,
    global_donor_contributions: DataFrame,
    announcements: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Summarize each country fund, the global fund, and announced countries not yet funded.

    A country in the second announcement that matches no fund's base country gets a row of zeros.
    `outstanding` is pledged minus paid; write-offs are not deducted here.
    """
    is_funded = F.col("fund").isNotNull()
    is_announced_country = F.col("in_second") & (F.col("country") != GLOBAL_FUND)
    countries = (
        _aggregate_country_funds(donor_contributions, aliases)
        .join(get_announced_countries(announcements), "country", "full")
        .where(is_funded | is_announced_country)
        .withColumn("fund", F.coalesce("fund", "country"))
        .fillna(0, ["pledged", "paid", "records"])
        .fillna(False, FLAG_COLUMNS)
    )
    funds = union_by_name(
        countries, _aggregate_global_fund(global_donor_contributions)
    ).withColumn("outstanding", outstanding("pledged", "paid"))
    ranked = with_row_number(
        funds, F.desc("paid"), F.desc("pledged"), "fund", "records", *FLAG_COLUMNS
    )
    return ranked.select("row_no", "fund", *AMOUNT_COLUMNS, "records", *FLAG_COLUMNS)


def format_summary(summary: DataFrame) -> DataFrame:
    """Format the summary with whole dollars, flag symbols and a total computed before rounding."""
    with_symbols = summary.withColumns(
        {flag: format_flag(flag, otherwise=CROSS_MARK) for flag in FLAG_COLUMNS}
    )
    blank_flags = {flag: F.lit("") for flag in FLAG_COLUMNS}
    table = append_total_row(
        with_symbols, "fund", [*AMOUNT_COLUMNS, "records"], blank_flags
    )
    formatted_amounts = {amount: dollars(amount) for amount in AMOUNT_COLUMNS}
    return table.withColumns(
        formatted_amounts | {"records": format_thousands("records")}
    )


def coverage_by_fund(
    donor_contributions: DataFrame,
    global_donor_contributions: DataFrame,
    announcements: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Rank the funds of both mechanisms by paid amount and label their announcement coverage."""
    countries = with_announcement_flags(
        _aggregate_country_funds(donor_contributions, aliases), announcements
    )
    funds = union_by_name(
        countries, _aggregate_global_fund(global_donor_contributions)
    ).select(
        "mechanism",
        "fund",
        "country",
        "pledged",
        "paid",
        outstanding("pledged", "paid").alias("outstanding"),
        "records",
        *FLAG_COLUMNS,
        coverage_label(*FLAG_COLUMNS).alias("coverage"),
    )
    return with_row_number(funds, F.desc("paid"), "fund", "mechanism")


def _aggregate_country_funds(
    donor_contributions: DataFrame, aliases: DataFrame
) -> DataFrame:
    funds = aggregate_funding(donor_contributions, FUND_NAME).select(
        F.lit(COUNTRY_FUNDS).alias("mechanism"),
        F.col(FUND_NAME).alias("fund"),
        "pledged",
        "paid",
        F.col("contribution_rows").alias("records"),
    )
    return with_base_country(funds, aliases, "fund", "country")


def _aggregate_global_fund(global_donor_contributions: DataFrame) -> DataFrame:
    """Aggregate the global fund to one row, even for empty input. Both announcements cover it."""
    return global_donor_contributions.agg(
        F.lit(GLOBAL_FUND).alias("mechanism"),
        F.lit(GLOBAL_FUND).alias("fund"),
        F.lit("Global").alias("country"),
        total("pledge_amount_usd").alias("pledged"),
        total("received_amount_usd").alias("paid"),
        F.count("contribution_code").alias("records"),
        *(F.lit(True).alias(flag) for flag in FLAG_COLUMNS),
    )
