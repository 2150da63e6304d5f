"""Check that sketch-based estimates are within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

from pyspark.sql import functions as F

from commonpot.plans import estimates
from commonpot.queries import projects
from tests.helpers import make_df, group_records, rows, stored


def assert_close(estimate, values):
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_distinct_counts(spark, data_dir):
    by_fund_year = group_records(
        stored(data_dir, "fund_projects"), "pooled_fund_id", "allocation_year"
    )
    result = rows(projects.approx_distinct_partners(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, len(group)) for key, group in by_fund_year.items()
    ]
    cumulative_names = {}
    for fund, year, _, organization_count, code_count, cumulative_count in result:
        names = [row["organization_name"] for row in by_fund_year[fund, year]]
        cumulative_names.setdefault(fund, []).extend(names)
        assert_close(organization_count, names)
        assert_close(
            code_count, (row["chf_project_code"] for row in by_fund_year[fund, year])
        )
        assert_close(cumulative_count, cumulative_names[fund])


def test_distinct_counts_for_large_fund(spark):
    projects_df = spark.range(400_000).select(
        F.lit(1).alias("pooled_fund_id"),
        (2025 + F.col("id") % 2).alias("allocation_year"),
        (F.col("id") % 150_000).cast("string").alias("organization_name"),
        F.col("id").cast("string").alias("chf_project_code"),
    )
    for _, year, _, organization_count, code_count, cumulative_count in rows(
        estimates.estimate_distinct_partners(projects_df)
    ):
        assert_close(organization_count, range(75_000))
        assert_close(code_count, range(200_000))
        assert_close(cumulative_count, range(75_000 * (year - 2024)))


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    budgeted = (
        row for row in stored(data_dir, "fund_projects") if row["budget"] is not None
    )
    by_fund = group_records(budgeted, "pooled_fund_id")
    result = rows(projects.approx_budget_quantiles(spark, data_dir))
    assert [row[:1] for row in result] == list(by_fund)
    for fund, count, min_budget, *quantiles, max_budget in result:
        budgets = sorted(row["budget"] for row in by_fund[(fund,)])
        assert (count, min_budget, max_budget) == (
            len(budgets),
            budgets[0],
            budgets[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.75, 0.99), quantiles, strict=True):
            assert value in budgets
            assert bisect_left(budgets, value) <= (probability + 0.005) * count + 1
            assert bisect_right(budgets, value) >= (probability - 0.005) * count - 1


def test_quantiles_preserve_decimal_precision_for_large_budgets(spark):
    amounts = (
        "-123456789012345678.91",
        "0.07",
        "9999999999999.99",
        "999999999999999999.99",
    )
    budgets = [Decimal(amount) for amount in amounts]
    df = make_df(
        spark, "fund_projects", ({"pooled_fund_id": 1, "budget": b} for b in budgets)
    )
    assert rows(estimates.estimate_budget_quantiles(df), *estimates.QUANTILES) == [
        tuple(budgets)
    ]
