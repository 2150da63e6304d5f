"""Reports on the donor's pledges and payments to the country funds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.functions.display import dollars, format_thousands, format_percentage
from commonpot.functions.money import outstanding, ratio, total
from commonpot.functions.text import is_regional, regional_scheme
from commonpot.operators.layout import with_row_number, append_total_row
from commonpot.operators.linking import FUND_ID, FUND_NAME
from commonpot.operators.selection import filter_donor_all_years, filter_donor_year
from commonpot.operators.totals import aggregate_funding
from commonpot.settings import COUNTRY_FUNDS, Scope


def aggregate_funding_by_fund(contributions: DataFrame, scope: Scope) -> DataFrame:
    """Aggregate the donor's contributions for the year by fund, ranked by amount paid.

    Returns one row per fund id and name variant. Contributions with a null fund id or name are
    excluded.
    """
    funds = aggregate_funding(
        filter_donor_year(contributions, scope), FUND_ID, FUND_NAME
    ).select(
        F.lit(COUNTRY_FUNDS).alias("mechanism"),
        FUND_ID,
        F.col(FUND_NAME).alias("fund"),
        F.col("pledged").alias("pledge_amt"),
        F.col("paid").alias("paid_amt"),
        "contribution_rows",
    )
    return with_row_number(funds, F.desc("paid_amt"), FUND_ID, "fund")


def list_contributions(contributions: DataFrame, scope: Scope) -> DataFrame:
    """List the donor's individual contributions for the year.

    The donor name must match exactly; unlike in the reports, whitespace is not trimmed.
    """
    in_scope = (F.col("fiscal_year") == scope.year) & (
        F.col("donor_name") == scope.donor
    )
    return contributions.where(in_scope).select(
        FUND_NAME, "pledge_amt", "paid_amt", "pledge_date", "paid_date"
    )


def compute_paid_ratios(donor_contributions: DataFrame) -> DataFrame:
    """Compute the paid-to-pledged ratio per fund name and append a total row.

    The total row uses a ratio of sums, not a mean of ratios. The ratio is null when nothing was
    pledged.
    """
    measures = ["pledge_amt", "paid_amt", "contribution_records"]
    funds = aggregate_funding(donor_contributions, FUND_NAME).toDF(FUND_NAME, *measures)
    summary = append_total_row(
        with_row_number(funds, F.desc("paid_amt"), FUND_NAME), FUND_NAME, measures
    )
    return summary.select(
        "row_no",
        FUND_NAME,
        *measures,
        ratio("paid_amt", "pledge_amt").alias("paid_pct"),
        format_percentage("paid_amt", "pledge_amt").alias("paid_pct_label"),
    )


def format_paid_ratios(ratios: DataFrame) -> DataFrame:
    """Format the output of `compute_paid_ratios` as whole dollars and whole percentages."""
    return ratios.select(
        "row_no",
        F.col(FUND_NAME).alias("fund"),
        dollars("pledge_amt").alias("pledged"),
        dollars("paid_amt").alias("paid"),
        format_thousands("contribution_records").alias("records"),
        F.col("paid_pct_label").alias("paid_pct"),
    )


def compute_regional_totals(contributions: DataFrame, donor: str) -> DataFrame:
    """Compute the donor's yearly totals for each regional scheme and for single-country funds."""
    funds = aggregate_funding(
        filter_donor_all_years(contributions, donor), "fiscal_year", FUND_NAME
    )
    return (
        funds.groupBy(
            "fiscal_year",
            is_regional(FUND_NAME).alias("is_regional"),
            regional_scheme(FUND_NAME).alias("scheme"),
        )
        .agg(
            F.count("*").alias("fund_count"),
            total("pledged").alias("pledged"),
            total("paid").alias("paid"),
        )
        .withColumn("outstanding", outstanding("pledged", "paid"))
    )
