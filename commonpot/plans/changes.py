"""Change data capture for contributions: current state, version history and diffs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonpot import schemas
from commonpot.functions.money import amount_or_zero, total
from commonpot.operators.layout import with_row_number
from commonpot.operators.linking import FUND_ID, get_distinct_keys, with_match_flag
from commonpot.operators.scaling import prepare_lookup
from commonpot.operators.selection import (
    filter_donor_year,
    filter_not_null,
    is_donor,
    with_donor,
)
from commonpot.operators.sequences import (
    Sequences,
    next_value,
    previous_non_null,
    preceding_sum,
)
from commonpot.operators.totals import union_by_name
from commonpot.operators.versions import (
    CONTRIBUTION_CODE,
    VERSION_ORDER,
    filter_valid_updates,
    get_latest_updates,
)
from commonpot.settings import Scope

# A change in any of these starts a new validity period in a contribution's history.
TRACKED_COLUMNS = ("withdrawn", FUND_ID, "pledge_amt", "paid_amt")

# Columns required to determine whether a version's pledge is settled.
SETTLEMENT_COLUMNS = (
    "update_id",
    CONTRIBUTION_CODE,
    "changed_at",
    "withdrawn",
    "pledge_amt",
    "paid_amt",
)


def apply_latest_updates(snapshot: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into the snapshot, treating withdrawals as deletes.

    Each update replaces all snapshot rows with its contribution code. `update_id` comes from the
    applied update and is null for unchanged rows.
    """
    unchanged_df = snapshot.join(
        prepare_lookup(get_distinct_keys(latest_updates, CONTRIBUTION_CODE)),
        CONTRIBUTION_CODE,
        "left_anti",
    )
    upserts = latest_updates.where(~F.col("withdrawn"))
    return union_by_name(unchanged_df, upserts).select(
        *schemas.CONTRIBUTIONS, "update_id"
    )


def compute_snapshot_diff(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the totals by donor, year and fund that the updates add, remove or change.

    Each row is flagged as old, new or both, so the snapshot is scanned and aggregated only once.
    """
    flagged_snapshot = with_match_flag(
        snapshot, filter_valid_updates(updates), [CONTRIBUTION_CODE], "replaced"
    ).withColumns({"old": F.lit(True), "new": ~F.col("replaced")})
    upserts = (
        get_latest_updates(updates)
        .where(~F.col("withdrawn"))
        .withColumns({"old": F.lit(False), "new": F.lit(True)})
    )
    keys = ["donor", "fiscal_year", FUND_ID]
    amounts = {
        f"{side}_{name}": total(F.when(F.col(side), F.col(amount)))
        for name, amount in (("pledged", "pledge_amt"), ("paid", "paid_amt"))
        for side in ("old", "new")
    }
    has_changed = (amounts["old_pledged"] != amounts["new_pledged"]) | (
        amounts["old_paid"] != amounts["new_paid"]
    )
    change_kind = (
        F.when(~F.bool_or("old"), "added")
        .when(~F.bool_or("new"), "removed")
        .when(has_changed, "changed")
    )
    diff_df = (
        filter_not_null(with_donor(union_by_name(flagged_snapshot, upserts)), *keys)
        .groupBy(*keys)
        .agg(
            change_kind.alias("change_kind"),
            *(amount.alias(name) for name, amount in amounts.items()),
        )
    )
    return filter_not_null(diff_df, "change_kind")


def compute_daily_funding(
    snapshot: DataFrame, updates: DataFrame, scope: Scope
) -> DataFrame:
    """Compute end-of-day fund totals for the donor and year, for each day updates were received.

    Avoids building daily snapshots: updates are deduplicated to one per contribution code and day,
    each change of the latest version becomes a delta to its fund's totals, and running sums of the
    deltas give the daily totals.
    """
    received_date = F.col("received_at").cast("date").alias("report_date")
    dates = filter_not_null(updates, "received_at").select(received_date).distinct()
    days = prepare_lookup(with_row_number(dates, "report_date", column="day"))

    in_scope = (F.col("fiscal_year") == scope.year) & is_donor(
        "donor_name", scope.donor
    )
    scoped_funding = F.when(
        in_scope & ~F.col("withdrawn"), F.struct(FUND_ID, "pledge_amt", "paid_amt")
    )
    code_window = Window.partitionBy(CONTRIBUTION_CODE).orderBy("day")
    version_changes = (
        filter_valid_updates(updates)
        .groupBy(CONTRIBUTION_CODE, received_date)
        .agg(
            F.max(F.struct(*VERSION_ORDER, scoped_funding.alias("share"))).alias("new")
        )
        .join(days, "report_date")
        .withColumn(
            "old",
            F.max("new").over(code_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .where(F.isnull("old") | (F.col("new") > F.col("old")))
    )

    def build_delta(day: Column, sign: int, funding: Column) -> Column:
        return F.struct(
            day.alias("day"), F.lit(sign).alias("sign"), funding.alias("row")
        )

    day = F.col("day")
    funding = F.struct(FUND_ID, "pledge_amt", "paid_amt")
    update_deltas = F.array(
        build_delta(day, 1, F.col("new.share")),
        build_delta(day, -1, F.col("old.share")),
    )
    first_update_days = prepare_lookup(
        version_changes.where(F.isnull("old")).select(CONTRIBUTION_CODE, "day")
    )
    baseline_df = filter_donor_year(snapshot, scope).join(
        first_update_days, CONTRIBUTION_CODE, "left"
    )
    baseline_deltas = F.array(
        build_delta(F.lit(1), 1, funding), build_delta(day, -1, funding)
    )
    deltas = union_by_name(
        version_changes.select(F.inline(update_deltas)),
        baseline_df.select(F.inline(baseline_deltas)),
    )

    sign, last_day = F.col("sign"), days.count()
    fund_window = Window.partitionBy(FUND_ID).orderBy("day")
    running_totals = (
        filter_not_null(deltas.select("day", "sign", "row.*"), "day", FUND_ID)
        .groupBy(FUND_ID, "day")
        .agg(
            F.sum(F.sum(sign)).over(fund_window).alias("row_count"),
            amount_or_zero(
                F.sum(F.sum(sign * F.col("pledge_amt"))).over(fund_window)
            ).alias("pledged"),
            amount_or_zero(
                F.sum(F.sum(sign * F.col("paid_amt"))).over(fund_window)
            ).alias("paid"),
            F.lead("day", 1, last_day + 1).over(fund_window).alias("next_change"),
        )
    )
    return (
        running_totals.where((F.col("row_count") > 0) & (day <= last_day))
        .withColumn("day", F.explode(F.sequence(day, F.col("next_change") - 1)))
        .join(days, "day")
        .select("report_date", FUND_ID, "row_count", "pledged", "paid")
    )


def build_scd2_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with numbered, contiguous validity periods per contribution.

    An update that changes no tracked column extends the previous period. `valid_to` is exclusive,
    and null for the current version.
    """
    state = F.struct(*TRACKED_COLUMNS)
    versions = (
        filter_valid_updates(updates)
        .select(CONTRIBUTION_CODE, *VERSION_ORDER, *TRACKED_COLUMNS)
        .distinct()
    )
    periods = (
        Sequences.of(versions, [CONTRIBUTION_CODE], VERSION_ORDER)
        .look(state_before=previous_non_null(state))
        .where(~state.eqNullSafe(F.col("state_before")))
        .look(earlier=preceding_sum(F.lit(1)), valid_to=next_value(F.col("changed_at")))
    )
    return periods.rows.select(
        CONTRIBUTION_CODE,
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "update_id",
        *TRACKED_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def detect_settlement_events(updates: DataFrame) -> DataFrame:
    """Return updates where a pledge becomes fully paid (`settled`) or no longer is (`reopened`)."""
    pledged = F.col("pledge_amt")
    is_settled = ~F.col("withdrawn") & (pledged > 0) & (F.col("paid_amt") >= pledged)
    versions = (
        filter_valid_updates(updates)
        .select(
            *SETTLEMENT_COLUMNS, F.coalesce(is_settled, F.lit(False)).alias("settled")
        )
        .distinct()
    )
    transitions = (
        Sequences.of(versions, [CONTRIBUTION_CODE], VERSION_ORDER)
        .look(was_settled=previous_non_null(F.col("settled")))
        .rows.where(F.col("settled") != F.coalesce("was_settled", F.lit(False)))
    )
    return transitions.select(
        "update_id",
        CONTRIBUTION_CODE,
        F.when(F.col("settled"), "settled").otherwise("reopened").alias("event_kind"),
        "changed_at",
        "pledge_amt",
        "paid_amt",
    )
