"""Cross-donor analytics. Donor cardinality grows with the data, and the key may be skewed."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions.money import outstanding, ratio, total
from commonpot.functions.text import strip
from commonpot.operators.layout import over_all_rows
from commonpot.operators.linking import FUND_ID, get_distinct_keys
from commonpot.operators.names import with_canonical_name
from commonpot.operators.scaling import checkpoint, prepare_lookup
from commonpot.operators.selection import filter_not_null, with_donor
from commonpot.operators.sequences import with_rank
from commonpot.operators.totals import aggregate_funding, union_by_name
from commonpot.settings import COUNTRY_FUNDS, GLOBAL_FUND


def rank_donors(
    contributions: DataFrame, global_flat: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Rank donors per year by total paid across both mechanisms; ties share a rank.

    Donor names from the two feeds are canonicalized using the `donor` aliases.
    """
    country_payments = contributions.select(
        F.col("fiscal_year").alias("report_year"),
        F.col("donor_name").alias("name"),
        "paid_amt",
    )
    global_payments = global_flat.select(
        F.col("contribution_year").alias("report_year"),
        F.col("donor").alias("name"),
        "received_amount_usd",
    )
    totals_by_raw_name = (
        filter_not_null(
            union_by_name(country_payments, global_payments), "report_year", "name"
        )
        .groupBy("report_year", "name")
        .agg(
            total("paid_amt").alias("country"),
            total("received_amount_usd").alias("global"),
        )
    )
    donor_totals = checkpoint(
        with_canonical_name(
            totals_by_raw_name, "donor", strip("name"), aliases, "donor"
        )
        .groupBy("report_year", "donor")
        .agg(
            total("country").alias("country_paid"),
            total("global").alias("global_paid"),
            total(F.col("country") + F.col("global")).alias("total_paid"),
        )
    )
    yearly_totals = donor_totals.groupBy("report_year").agg(
        total("total_paid").alias("year_paid")
    )
    return (
        with_rank(donor_totals, "report_year", "total_paid", "donor_rank")
        .join(prepare_lookup(yearly_totals), "report_year")
        .withColumn("paid_share", ratio("total_paid", "year_paid"))
        .drop("year_paid")
    )


def compute_donor_concentration(
    contributions: DataFrame, tracked_donor: str
) -> DataFrame:
    """Compute donor concentration and the top and tracked donors' shares per fund and year.

    `concentration` is the Herfindahl-Hirschman index (sum of squared shares): 1 for a single
    donor, near 0 for many small ones.
    """
    paid = F.col("paid")
    fund_stats = (
        aggregate_funding(
            _exclude_transfers(contributions), FUND_ID, "fiscal_year", "donor"
        )
        .where(paid > 0)
        .groupBy(FUND_ID, "fiscal_year")
        .agg(
            F.count("*").alias("donor_count"),
            total(paid).alias("paid_total"),
            F.min(F.struct(-paid, "donor"))["donor"].alias("top_donor"),
            F.max(paid).alias("top_paid"),
            total(F.when(F.col("donor") == tracked_donor, paid)).alias("tracked_paid"),
            F.sum(F.pow(paid, 2)).alias("squares"),
        )
    )
    return fund_stats.select(
        FUND_ID,
        "fiscal_year",
        "donor_count",
        "paid_total",
        "top_donor",
        ratio("top_paid", "paid_total").alias("top_share"),
        ratio("tracked_paid", "paid_total").alias("tracked_share"),
        ratio("squares", F.pow("paid_total", 2)).alias("concentration"),
    )


def compute_donor_retention(contributions: DataFrame) -> DataFrame:
    """Count retained, first-time, regained and lapsed donors per fund and year.

    A donor is active in a fund and year if it has a positive pledge. Lapses are not reported for
    the year after the data ends.
    """
    year = F.col("fiscal_year").cast("bigint")
    window = Window.partitionBy(FUND_ID, "donor").orderBy("fiscal_year")
    pledges = _exclude_transfers(contributions).where(F.col("pledge_amt") > 0)
    active_years = get_distinct_keys(
        pledges, FUND_ID, "donor", "fiscal_year"
    ).withColumns(
        {
            "gap": year - F.lag(year).over(window),
            "next_gap": F.lead(year).over(window) - year,
        }
    )
    active_status = (
        F.when(F.col("gap").isNull(), "first_time")
        .when(F.col("gap") == 1, "retained")
        .otherwise("regained")
    )
    lapsed_status = F.when(~F.col("next_gap").eqNullSafe(1), "lapsed")
    events = F.array(
        F.struct(year.alias("year"), active_status.alias("kind")),
        F.struct((year + 1).alias("year"), lapsed_status.alias("kind")),
    )
    statuses = ["retained", "first_time", "regained", "lapsed"]
    counts = (
        filter_not_null(active_years.select(FUND_ID, F.inline(events)), "kind")
        .groupBy(FUND_ID, "year")
        .agg(
            *(F.count_if(F.col("kind") == status).alias(status) for status in statuses)
        )
    )
    return (
        counts.withColumn("year_after_end", over_all_rows(F.max("year")))
        .where(F.col("year") < F.col("year_after_end"))
        .select(FUND_ID, F.col("year").cast("int").alias("fiscal_year"), *statuses)
    )


def compute_payment_delays(contributions: DataFrame) -> DataFrame:
    """Compute each donor's exact median, p90 and amount-weighted mean days from pledge to payment.

    Payments are pre-aggregated by delay, so even the largest donor's window partition has only
    one row per distinct delay.
    """
    delay = F.datediff(
        F.col("paid_date").cast("date"), F.col("pledge_date").cast("date")
    )
    histogram = (
        filter_not_null(
            with_donor(contributions), "donor_name", "pledge_date", "paid_date"
        )
        .where(F.col("paid_amt") > 0)
        .groupBy("donor", delay.alias("delay"))
        .agg(F.count("*").alias("payments"), F.sum("paid_amt").alias("paid"))
    )
    donor_window = Window.partitionBy("donor")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("payments").over(donor_window.orderBy("delay")),
            "all_payments": F.sum("payments").over(donor_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("reached") * 100 >= F.col("all_payments") * percent
        return F.min(F.when(meets_threshold, F.col("delay")))

    return cumulative.groupBy("donor").agg(
        F.sum("payments").alias("payments"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        ratio(F.sum(F.col("delay") * F.col("paid")), F.sum("paid")).alias(
            "weighted_mean_days"
        ),
    )


def compute_pledge_ageing(
    contributions: DataFrame, global_flat: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate outstanding pledges by mechanism, donor and age band on the `as_of` date.

    Balances are computed per contribution, so overpaying one does not offset another.
    """
    country_balances = contributions.select(
        F.lit(COUNTRY_FUNDS).alias("mechanism"),
        F.col("donor_name").alias("donor"),
        "pledge_date",
        outstanding("pledge_amt", "paid_amt").alias("open"),
    )
    global_balances = global_flat.select(
        F.lit(GLOBAL_FUND).alias("mechanism"),
        "donor",
        "pledge_date",
        F.col("outstanding_amount_usd").alias("open"),
    )
    age = F.col("age")
    age_band = (
        F.when(age.isNull(), "undated")
        .when(age <= 90, "0-90")
        .when(age <= 365, "91-365")
        .otherwise("366+")
    )
    donor = F.coalesce(strip("donor"), F.lit(""))
    return (
        union_by_name(country_balances, global_balances)
        .where(F.col("open") > 0)
        .withColumn("age", F.datediff(F.lit(as_of), F.col("pledge_date").cast("date")))
        .groupBy("mechanism", donor.alias("donor"), age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_rows"),
            total("open").alias("open_amount"),
            F.max(age).alias("oldest_days"),
        )
    )


def _exclude_transfers(contributions: DataFrame) -> DataFrame:
    """Filter out inter-fund transfers, whose "donor" is another fund."""
    return with_donor(contributions.where(F.col("source_fund_id").isNull()))
