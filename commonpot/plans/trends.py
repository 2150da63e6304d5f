"""Funding time series. Records are pre-aggregated, so windows process one row per period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions.money import amount_or_zero, ratio, total
from commonpot.operators.linking import FUND_ID
from commonpot.operators.selection import (
    filter_donor_all_years,
    filter_not_null,
    is_donor,
    with_donor,
)
from commonpot.operators.totals import aggregate_funding, project_aggs, reconcile_totals

MIN_TREND_YEARS = 3


def compute_contribution_trends(contributions: DataFrame) -> DataFrame:
    """Compute yearly totals, year-over-year growth and running totals per donor and fund.

    Growth is relative to the previous calendar year, which counts as 0 if it has no rows.
    """
    group_keys = ["donor", FUND_ID, "fiscal_year"]
    year_window = Window.partitionBy("donor", FUND_ID).orderBy(
        F.col("fiscal_year").cast("bigint")
    )
    paid = F.col("paid")
    previous_paid = F.col("previous_paid")
    return (
        aggregate_funding(with_donor(contributions), *group_keys)
        .withColumn(
            "previous_paid",
            amount_or_zero(F.sum(paid).over(year_window.rangeBetween(-1, -1))),
        )
        .select(
            *group_keys,
            "pledged",
            paid,
            previous_paid,
            F.when(previous_paid > 0, ratio(paid - previous_paid, previous_paid)).alias(
                "growth"
            ),
            amount_or_zero(F.sum(paid).over(year_window)).alias("cumulative_paid"),
        )
    )


def monthly_pledged_and_paid(contributions: DataFrame, donor: str) -> DataFrame:
    """Compute the donor's monthly pledged, paid and outstanding amounts per fund, filling gaps."""

    def build_transaction(kind: str, date_col: str, amount_col: str) -> Column:
        month = F.trunc(F.col(date_col).cast("date"), "month")
        return F.struct(
            F.lit(kind).alias("kind"),
            month.alias("month"),
            F.col(amount_col).alias("usd"),
        )

    transactions = filter_donor_all_years(contributions, donor).select(
        FUND_ID,
        F.inline(
            F.array(
                build_transaction("pledged", "pledge_date", "pledge_amt"),
                build_transaction("paid", "paid_date", "paid_amt"),
            )
        ),
    )
    kinds = ["pledged", "paid"]
    monthly_totals = (
        filter_not_null(transactions, FUND_ID, "month", "usd")
        .groupBy(FUND_ID, "month")
        .agg(
            *(
                total(F.when(F.col("kind") == kind, F.col("usd"))).alias(kind)
                for kind in kinds
            )
        )
    )
    month_window = Window.partitionBy(FUND_ID).orderBy("month")
    month_index = F.year("month") * 12 + F.month("month")
    gap_months = F.coalesce(
        F.lead(month_index).over(month_window) - month_index - 1, F.lit(0)
    )
    outstanding_balance = amount_or_zero(
        F.sum(F.col("pledged") - F.col("paid")).over(month_window)
    )
    return (
        monthly_totals.withColumns(
            {"outstanding": outstanding_balance, "quiet_after": gap_months}
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet_after")))
        .select(
            FUND_ID,
            F.add_months("month", "later").alias("month_start"),
            *(
                amount_or_zero(F.when(F.col("later") == 0, F.col(kind))).alias(kind)
                for kind in kinds
            ),
            "outstanding",
        )
    )


def contributions_vs_budgets(
    contributions: DataFrame, projects: DataFrame, donor: str
) -> DataFrame:
    """Compare all donors' payments to approved budgets per fund and year, with a running balance.

    Inbound transfers count as paid; outbound transfers are not deducted.
    """
    income = (
        filter_not_null(contributions, FUND_ID, "fiscal_year")
        .groupBy(FUND_ID, F.col("fiscal_year").alias("report_year"))
        .agg(
            total("paid_amt").alias("paid_total"),
            total(F.when(is_donor("donor_name", donor), F.col("paid_amt"))).alias(
                "donor_paid"
            ),
        )
    )
    approvals = (
        filter_not_null(projects, FUND_ID, "allocation_year")
        .groupBy(FUND_ID, F.col("allocation_year").alias("report_year"))
        .agg(*project_aggs())
    )
    year_window = Window.partitionBy(FUND_ID).orderBy("report_year")
    return reconcile_totals(income, approvals, [FUND_ID, "report_year"]).withColumns(
        {
            "balance": amount_or_zero(
                F.sum(F.col("paid_total") - F.col("project_budget")).over(year_window)
            ),
            "budget_to_paid": ratio("project_budget", "paid_total"),
        }
    )


def compute_transfer_balance(contributions: DataFrame) -> DataFrame:
    """Compute donor payments, transfers in and out, and the net amount per fund and year.

    Summing all payments double-counts transfers. `retained` counts each transferred amount once,
    in its final destination fund.
    """
    source_fund_id = F.col("source_fund_id")
    inflow_kind = F.when(source_fund_id.isNull(), "from_donors").otherwise(
        "transferred_in"
    )
    ledger_entries = F.array(
        F.struct(F.col(FUND_ID), inflow_kind.alias("kind")),
        F.struct(source_fund_id.alias(FUND_ID), F.lit("transferred_out").alias("kind")),
    )
    transactions = contributions.select(
        "fiscal_year", "paid_amt", F.inline(ledger_entries)
    )
    amount_aggs = (
        total(F.when(F.col("kind") == kind, F.col("paid_amt"))).alias(kind)
        for kind in ("from_donors", "transferred_in", "transferred_out")
    )
    retained = F.col("from_donors") + F.col("transferred_in") - F.col("transferred_out")
    return (
        filter_not_null(transactions, FUND_ID, "fiscal_year")
        .groupBy(FUND_ID, "fiscal_year")
        .agg(*amount_aggs)
        .withColumn("retained", amount_or_zero(retained))
    )


def forecast_linear_trend(contributions: DataFrame, year: int) -> DataFrame:
    """Forecast each donor's payments in `year` by least-squares regression on earlier years.

    Years with no rows are excluded from the fit. The sums use exact decimals, so the result does
    not depend on the order in which tasks finish.
    """
    yearly_totals = aggregate_funding(with_donor(contributions), "donor", "fiscal_year")
    is_historical = F.col("fiscal_year") < year
    x = F.when(is_historical, F.col("fiscal_year").cast("decimal(10,0)") - year)
    y = F.when(is_historical, F.col("paid"))
    regression_sums = yearly_totals.groupBy("donor").agg(
        F.count_if(is_historical).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        total(F.when(F.col("fiscal_year") == year, F.col("paid"))).alias("actual_paid"),
    )
    n, sx, sy, sxx, sxy = (F.col(name) for name in ("n", "sx", "sy", "sxx", "sxy"))
    denominator = n * sxx - sx * sx
    return regression_sums.where(n >= MIN_TREND_YEARS).select(
        "donor",
        n.alias("years_used"),
        ratio(n * sxy - sx * sy, denominator).alias("yearly_trend"),
        F.greatest(ratio(sy * sxx - sx * sxy, denominator), F.lit(0.0)).alias(
            "forecast_paid"
        ),
        "actual_paid",
    )
