"""Queries that compare donors and funds and track them over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from commonpot.operators.instalments import flatten
from commonpot.plans import crosswalk, donors, networks, trends
from commonpot.settings import DEFAULT_SCOPE, SNAPSHOT_DATE, Scope
from commonpot.sources.tables import Tables


def contributions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly contributions per donor and fund, with growth and running totals."""
    return trends.compute_contribution_trends(Tables(spark, data_dir).contributions)


def monthly_pledged_and_paid(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the donor's monthly pledged, paid and outstanding amounts per fund, filling gaps."""
    return trends.monthly_pledged_and_paid(
        Tables(spark, data_dir).contributions, scope.donor
    )


def contributions_vs_budgets(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare each fund's yearly income to its approved budgets, with a running balance."""
    tables = Tables(spark, data_dir)
    return trends.contributions_vs_budgets(
        tables.contributions, tables.projects, scope.donor
    )


def fund_transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donor payments, transfers in and out, and the net amount per fund and year."""
    return trends.compute_transfer_balance(Tables(spark, data_dir).contributions)


def contribution_trend_forecast(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare each donor's actual payments in the report year to a linear trend forecast."""
    return trends.forecast_linear_trend(
        Tables(spark, data_dir).contributions, scope.year
    )


def donor_country_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk's funding and project metrics for all donors and years."""
    tables = Tables(spark, data_dir)
    return crosswalk.donor_country_year_totals(
        tables.contributions, tables.projects, tables.aliases
    )


def donor_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank donors within each year by total amount paid across all funds."""
    tables = Tables(spark, data_dir)
    return donors.rank_donors(
        tables.contributions, flatten(tables.global_contributions), tables.aliases
    )


def fund_donor_concentration(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure each fund's yearly dependence on its largest donor and on `scope.donor`."""
    return donors.compute_donor_concentration(
        Tables(spark, data_dir).contributions, scope.donor
    )


def donor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's retained, first-time, regained and lapsed donors per year."""
    return donors.compute_donor_retention(Tables(spark, data_dir).contributions)


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the delay from pledge to payment for each donor."""
    return donors.compute_payment_delays(Tables(spark, data_dir).contributions)


def outstanding_pledge_ageing(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return outstanding pledges per mechanism and donor, grouped into ageing buckets."""
    tables = Tables(spark, data_dir)
    return donors.compute_pledge_ageing(
        tables.contributions, flatten(tables.global_contributions), as_of
    )


def transfer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds each donor supports directly or reaches through inter-fund transfers."""
    return networks.transfer_reach(Tables(spark, data_dir).contributions)
