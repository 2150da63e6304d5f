"""Global fund reports: donor balances, approvals and validation metrics for both.

`flat_df` holds contributions in the 28-column schema of `operators.instalments.flatten` or the XML
load; `nested_df` holds contributions that still have their instalment arrays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonpot import schemas
from commonpot.functions.money import sum_counts, amount_or_zero, outstanding, total
from commonpot.operators.layout import unpivot_metrics, with_row_number
from commonpot.operators.selection import filter_not_null, is_global_donor_row
from commonpot.operators.totals import combine_single_row_aggregates
from commonpot.settings import Scope

# Grouping keys for each of the four approval summaries.
SUMMARY_KEYS = {
    "country": ("country_name",),
    "agency": ("agency_name", "agency_short_name"),
    "sector": ("project_sector_name",),
    "window": ("window_full_name",),
}

# Running totals use chunks of this many instalments plus a carry-over, to keep long arrays cheap.
_LEDGER_CHUNK_SIZE = 128


def compute_balances(flat_df: DataFrame) -> DataFrame:
    """Select pledged, committed, received, written-off and outstanding amounts per contribution."""
    return flat_df.select(
        "contribution_id",
        "contribution_code",
        "donor",
        "contribution_year",
        "pledge_date",
        "pledge_amount_usd",
        "commitment_amount_usd",
        "received_date",
        "received_currency",
        "received_amount_usd",
        "writeoff_amount_usd",
        "outstanding_amount_usd",
    )


def compute_donor_metrics(flat_df: DataFrame, scope: Scope) -> DataFrame:
    """Aggregate the donor's contributions for the year into six metrics."""
    # Published metric names include the donor's short label.
    donor = scope.donor_label
    metrics = {
        f"{donor} CERF contribution records": "donor_rows",
        f"{donor} pledged amount": "pledged",
        f"{donor} committed amount": "committed",
        f"{donor} received / paid amount": "received",
        f"{donor} writeoff amount": "written_off",
        f"{donor} outstanding amount": "outstanding",
    }
    return unpivot_metrics(
        _compute_contribution_metrics(flat_df.where(is_global_donor_row(scope)), scope),
        "metric",
        {name: amount_or_zero(column) for name, column in metrics.items()},
    )


def compute_validation_metrics(
    flat_df: DataFrame, projects: DataFrame, scope: Scope
) -> DataFrame:
    """Return thirteen validation metrics for one year, as strings. Values never fail the job."""
    dimensions = {
        "countries": "country_name",
        "agencies": "agency_name",
        "sectors": "project_sector_name",
    }
    project_metrics = (
        projects.groupBy(*dimensions.values())
        .agg(
            F.count("*").alias("projects"),
            total("total_amount_approved").alias("approved"),
        )
        .agg(
            sum_counts("projects").alias("projects"),
            total("approved").alias("approved"),
            *(
                F.count_distinct(column).alias(name)
                for name, column in dimensions.items()
            ),
        )
    )
    # Published check names include the donor's short label.
    donor = scope.donor_label
    checks = {
        "CERF contribution rows": F.col("all_rows"),
        "CERF project rows": F.col("projects"),
        f"{donor} CERF contribution rows": F.col("donor_rows"),
        f"{donor} donor name used": F.lit(scope.global_donor),
        "CERF year": F.lit(scope.year),
        f"{donor} pledged total": F.col("pledged"),
        f"{donor} committed total": F.col("committed"),
        f"{donor} received / paid total": F.col("received"),
        f"{donor} outstanding total": F.col("outstanding"),
        "CERF project countries": F.col("countries"),
        "CERF project agencies": F.col("agencies"),
        "CERF project sectors": F.col("sectors"),
        "Total CERF amount approved": F.col("approved"),
    }
    return unpivot_metrics(
        combine_single_row_aggregates(
            _compute_contribution_metrics(flat_df, scope), project_metrics
        ),
        "check",
        {name: value.cast("string") for name, value in checks.items()},
    )


def _compute_contribution_metrics(flat_df: DataFrame, scope: Scope) -> DataFrame:
    """Count all records and aggregate the donor's contributions in a single pass."""
    amount_columns = {
        "pledged": "pledge_amount_usd",
        "committed": "commitment_amount_usd",
        "received": "received_amount_usd",
        "written_off": "writeoff_amount_usd",
        "outstanding": "outstanding_amount_usd",
    }
    in_scope = F.col("own")
    return flat_df.withColumn("own", is_global_donor_row(scope)).agg(
        F.count("*").alias("all_rows"),
        F.count_if(in_scope).alias("donor_rows"),
        *(
            total(F.when(in_scope, F.col(column))).alias(name)
            for name, column in amount_columns.items()
        ),
    )


def aggregate_approvals_by(projects: DataFrame, name: str) -> DataFrame:
    """Aggregate approvals for one summary, ranked by descending total, reading no other keys."""
    keys = SUMMARY_KEYS[name]
    return with_row_number(
        _aggregate_approvals(projects, *keys), F.desc("total_approved"), *keys
    )


def _aggregate_approvals(projects: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_not_null(projects, *keys)
        .groupBy(*keys)
        .agg(
            F.count("project_id").alias("project_count"),
            total("total_amount_approved").alias("total_approved"),
        )
    )


def build_approval_summaries(projects: DataFrame) -> DataFrame:
    """Aggregate approvals by country, agency, sector and funding window in a single scan.

    Groups are ranked by descending total. A project with a null grouping key is excluded only
    from the summary that uses that key.
    """
    keys = ["summary_name", "group_name", "short_name"]
    groups = _aggregate_approvals(_explode_by_summary(projects), *keys)
    rank_window = Window.partitionBy("summary_name").orderBy(
        F.desc("total_approved"), *keys[1:]
    )
    return groups.withColumn("row_no", F.row_number().over(rank_window))


def one_summary(summaries: DataFrame, name: str) -> DataFrame:
    """Select one summary from `build_approval_summaries` and restore its key column names."""
    keys = (
        F.col(generic_key).alias(key)
        for generic_key, key in zip(
            ("group_name", "short_name"), SUMMARY_KEYS[name], strict=False
        )
    )
    return summaries.where(F.col("summary_name") == name).select(
        *keys, "project_count", "total_approved", "row_no"
    )


def summary_reconciliation(projects: DataFrame) -> DataFrame:
    """Reconcile each summary with the yearly grand total, reporting rows dropped for null keys."""
    groups = (
        _explode_by_summary(projects)
        .groupBy("feed_year", "summary_name", "group_name", "short_name")
        .agg(
            F.count("*").alias("projects"),
            total("total_amount_approved").alias("approved"),
        )
    )
    has_keys = F.col("group_name").isNotNull() & F.col("short_name").isNotNull()
    return groups.groupBy("feed_year", "summary_name").agg(
        F.count_if(has_keys).alias("group_count"),
        total(F.when(has_keys, F.col("approved"))).alias("summary_total"),
        sum_counts(F.when(~has_keys, F.col("projects"))).alias("dropped_rows"),
        total(F.when(~has_keys, F.col("approved"))).alias("dropped_total"),
        total("approved").alias("grand_total"),
    )


def _explode_by_summary(projects: DataFrame) -> DataFrame:
    """Explode each project into one row per summary, with the grouping keys in generic columns."""
    key_structs = (
        F.struct(
            F.lit(name).alias("summary_name"),
            F.col(key).alias("group_name"),
            (F.col(extra_keys[0]) if extra_keys else F.lit("")).alias("short_name"),
        )
        for name, (key, *extra_keys) in SUMMARY_KEYS.items()
    )
    return projects.select("*", F.inline(F.array(*key_structs)))


def first_instalment_gap(nested_df: DataFrame) -> DataFrame:
    """Compute the amount missed by reading only the first instalment, per year and list."""
    amount_structs = (
        F.struct(
            F.lit(name).alias("list_name"),
            F.array_compact(f"{name}.amount_usd").alias("amounts"),
        )
        for name in schemas.INSTALMENT_LISTS
    )
    return (
        filter_not_null(nested_df, "contribution_year")
        .select("contribution_year", F.inline(F.array(*amount_structs)))
        .groupBy("contribution_year", "list_name")
        .agg(
            F.count_if(F.size("amounts") >= 1).alias("records_with_amount"),
            F.count_if(F.size("amounts") >= 2).alias("records_with_several"),
            total(F.get("amounts", 0)).alias("first_total"),
            total(_array_sum(F.col("amounts"))).alias("full_total"),
        )
        .withColumn("overlooked", outstanding("full_total", "first_total"))
    )


def build_instalment_ledger(nested_df: DataFrame) -> DataFrame:
    """Return one row per instalment with the running total of its list.

    Totals are computed within each row, which avoids a shuffle and keeps rows with duplicate ids
    separate.
    """
    id_columns = ["contribution_id", "contribution_year"]
    writeoffs = F.transform(
        "writeoffs",
        lambda entry: F.when(
            entry.isNotNull(), F.struct(entry.entry_date, F.lit(None), entry.amount_usd)
        ),
    ).cast(schemas.INSTALMENT_LISTS["pledges"])
    instalment_lists = nested_df.withColumn("writeoffs", writeoffs).unpivot(
        id_columns, list(schemas.INSTALMENT_LISTS), "list_name", "entries"
    )
    chunk_offsets = F.sequence(
        F.lit(0), F.size("entries") - 1, F.lit(_LEDGER_CHUNK_SIZE)
    )
    chunks = (
        instalment_lists.where(F.size("entries") > 0)
        .withColumn("skipped", F.explode(chunk_offsets))
        .withColumn(
            "carried", _array_sum(F.slice("entries.amount_usd", 1, F.col("skipped")))
        )
        .withColumn(
            "entries", F.slice("entries", F.col("skipped") + 1, _LEDGER_CHUNK_SIZE)
        )
    )
    chunk_running_total = _array_sum(
        F.slice("entries.amount_usd", 1, F.col("place") + 1)
    )
    entries = chunks.select("*", F.posexplode_outer("entries").alias("place", "entry"))
    return filter_not_null(entries, "entry").select(
        *id_columns,
        "list_name",
        (F.col("skipped") + F.col("place") + 1).alias("entry_no"),
        "entry.*",
        amount_or_zero(F.col("carried") + chunk_running_total).alias("running_usd"),
    )


def _array_sum(amounts: Column) -> Column:
    return F.aggregate(
        amounts,
        amount_or_zero(F.lit(0)),
        lambda acc, amount: acc + amount_or_zero(amount),
    )
