"""Tests that physical plans scale to large and skewed tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from commonpot import schemas
from commonpot.jobs import bundles
from commonpot.operators.scaling import (
    BROADCAST_LIMIT_SETTING,
    prepare_lookup,
    repartition_scan,
)
from commonpot.operators.selection import filter_donor_year, filter_allocation_year
from commonpot.plans import changes, quality
from commonpot.queries import catalog
from commonpot.settings import DEFAULT_SCOPE
from commonpot.sinks.releases import get_current_release
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder, get_shared_folder
from tests.helpers import assert_same_rows, rows

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_crosswalk_scans_each_feed_once_with_pushdown_and_pruning(
    spark, sample, plan_of
):
    plan = plan_of(catalog()["country_crosswalk"](spark, sample), "formatted")
    assert (
        plan.count("fund_contributions.parquet")
        == plan.count("fund_projects.parquet")
        == 1
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert "EqualTo(fiscal_year,2026)" in pushed_filters
    assert "StringContains(donor_name,United States)" in pushed_filters
    assert "EqualTo(allocation_year,2026)" in pushed_filters
    assert not re.search("project_summary|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("summary", ["country", "agency", "sector", "window"])
def test_approval_summary_reads_only_required_columns(spark, sample, plan_of, summary):
    result = catalog()[f"approved_by_{summary}"](spark, sample)
    plan = plan_of(result, "formatted")
    read_cols = set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1]))
    assert read_cols == {
        "project_id",
        "feed_year",
        "total_amount_approved",
        *result.columns[:-3],
    }
    assert "Generate" not in plan and plan.count("hashpartitioning") == 1


def test_approvals_join_payments_without_shuffle(spark, sample, plan_of):
    plan = plan_of(catalog()["approval_lag_after_payment"](spark, sample), "formatted")
    assert ") Exchange" not in plan and plan.count("fund_projects.parquet") == 1
    assert "struct<chf_project_code:string,pooled_fund_id:bigint,approval_date:" in plan


def test_scd2_history_shuffles_periods_once_plus_boundary_keys(spark, sample, plan_of):
    plan = plan_of(changes.build_scd2_history(Tables(spark, sample).updates))
    periods_plan, boundary_plan = plan.split("BroadcastExchange", 1)
    assert periods_plan.count("Exchange") == 1 and "FileScan" not in plan
    assert boundary_plan.count("Exchange hash") == 2
    assert boundary_plan.rindex("Exchange hash") < boundary_plan.index("LeftSemi")


def test_bundle_raw_tables_are_partition_pruned_by_year(
    spark, awkward, out_dir, plan_of
):
    catalog()["donor_funding_bundle"](spark, awkward, out_dir=out_dir)
    read_table = get_current_release(spark, out_dir).table
    for year_df in (
        filter_donor_year(read_table(bundles.FUNDING_CONTRIBUTIONS), DEFAULT_SCOPE),
        filter_allocation_year(read_table(bundles.FUNDING_PROJECTS), 2026),
    ):
        assert re.search(
            r"PartitionFilters: .*_year#\d+ = 2026", plan_of(year_df, "formatted")
        )


def test_top_n_per_fund_applies_group_limit_before_shuffle(spark, sample, plan_of):
    plan = plan_of(catalog()["top_organizations_per_fund_year"](spark, sample))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["flatten_global_contributions", "global_instalment_ledger"]
)
def test_row_level_transforms_do_not_shuffle(spark, sample, plan_of, name):
    assert "Exchange" not in plan_of(catalog()[name](spark, sample))


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, plan_of):
    configure(NO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: "1000"})
    facts = spark.range(10**9)
    wide_lookup = spark.range(10).withColumn("text", F.lit("x" * 200))
    assert "Broadcast" not in plan_of(
        facts.join(prepare_lookup(wide_lookup), "id", "left")
    )
    assert "Broadcast" in plan_of(
        facts.join(prepare_lookup(spark.range(10)), "id", "left")
    )
    assert "Broadcast" not in plan_of(
        facts.join(prepare_lookup(spark.range(1000)), "id", "left")
    )


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, configure, plan_of):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    configure(NO_BROADCAST_CONF | skew_conf)
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in schemas.CONTRIBUTIONS.items()
    }
    code = F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("hot")
    columns = null_columns | {
        "contribution_code": code,
        "pooled_fund_id": F.xxhash64("id"),
    }
    checked_df = quality.checked_contributions(
        spark.range(0, 40_000, 1, 8).withColumns(columns)
    )
    assert sum("repeated_code" in row.reasons for row in checked_df.collect()) == 36_000
    assert "skew=true" in plan_of(checked_df)


@pytest.mark.parametrize(
    "name",
    [
        "supported_projects",
        "approval_lag_after_payment",
        "projects_by_boundary",
        "snapshot_funding_diff",
        "fund_identity_groups",
    ],
)
def test_results_do_not_depend_on_broadcasting(spark, awkward, configure, name):
    expected = rows(catalog()[name](spark, awkward))
    configure(NO_BROADCAST_CONF)
    assert_same_rows(catalog()[name](spark, awkward), expected)


def test_only_small_scans_are_repartitioned_across_all_cores(spark, plan_of):
    cores = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(1000 * cores, numPartitions=cores).where("id < 1000")
    assert (
        len(set(rows(repartition_scan(skewed_df).select(F.spark_partition_id()))))
        == cores
    )
    assert "Exchange" not in plan_of(
        repartition_scan(spark.range(1000, numPartitions=2 * cores))
    )


@pytest.mark.parametrize("name", ["donor_league_table", "transfer_reach"])
def test_result_survives_loss_of_shuffle_output_and_cache(spark, awkward, name):
    result = catalog()[name](spark, awkward)
    expected = rows(result)
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result, expected)


def test_default_output_is_unique_path_in_shared_folder(spark):
    assert resolve_output_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_folder(spark) != resolve_output_folder(spark)


def test_cluster_without_shared_folder_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
