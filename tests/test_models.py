"""Test the models for holdout performance, target leakage and edge-case handling."""

import math
import random
from datetime import datetime
from decimal import Decimal
from itertools import product
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from commonpot.models import budgets, late_payments, sectors, topics
from commonpot.models.store import EVALUATION, PREDICTIONS, load_model
from commonpot.operators.linking import get_linked_projects
from commonpot.queries import models
from commonpot.settings import DEFAULT_SCOPE
from commonpot.sinks.releases import get_current_release
from commonpot.sources.tables import Tables
from tests.helpers import assert_same_rows, make_df, rows, stored


def read_evaluation(spark, out_dir):
    return get_current_release(spark, out_dir).table(EVALUATION).first()


def test_sector_classifier_meets_accuracy_threshold(spark, sample, out_dir):
    result = models.project_sector_classifier(spark, sample, out_dir=out_dir)
    labelled = [row for row in result.collect() if row.sector_name is not None]
    accuracy = fmean(row.sector_name == row.predicted_sector for row in labelled)
    assert accuracy > 0.7
    assert read_evaluation(spark, out_dir).accuracy == pytest.approx(accuracy)

    projects_df = Tables(spark, sample).projects
    is_holdout = F.col("allocation_year") == 2026
    expected = rows(result.where(is_holdout), "chf_project_code", "predicted_sector")
    uppercased_df = projects_df.where(is_holdout).withColumn(
        "project_title", F.upper("project_title")
    )
    relabelled_df = projects_df.withColumn(
        "sector_name", F.when(is_holdout, "Other").otherwise(F.col("sector_name"))
    )
    for model in (
        load_model(get_current_release(spark, out_dir)),
        sectors.train(relabelled_df, 2026),
    ):
        rescored_df = sectors.score(model, uppercased_df)
        assert rows(rescored_df, "chf_project_code", "predicted_sector") == expected


def test_budget_model_outperforms_median_baseline(spark, sample, out_dir):
    result = models.project_budget_model(spark, sample, out_dir=out_dir)
    holdout = [
        (float(b), e) for b, e in rows(result.where("budget > 0"), *result.columns[2:4])
    ]
    median_budget = median(
        float(row["budget"])
        for row in stored(sample, "fund_projects")
        if (row["budget"] or 0) > 0 and (row["allocation_year"] or 2026) < 2026
    )
    error = median(abs(math.log(budget / predicted)) for budget, predicted in holdout)
    assert error < 0.5 * median(
        abs(math.log(budget / median_budget)) for budget, _ in holdout
    )
    assert read_evaluation(spark, out_dir).median_log_error == pytest.approx(
        error, rel=0.01
    )

    is_holdout = F.col("allocation_year") == 2026
    inflated_df = Tables(spark, sample).projects.withColumn(
        "budget", F.when(is_holdout, 10**12).otherwise(F.col("budget"))
    )
    for model in (
        load_model(get_current_release(spark, out_dir)),
        budgets.train(inflated_df, 2026),
    ):
        rescored_df = budgets.score(model, inflated_df.where(is_holdout))
        assert_same_rows(
            rescored_df.select("expected_budget"), rows(result, "expected_budget")
        )
        assert set(rows(rescored_df, "is_unusual")) == {(True,)}


def test_late_pledges_have_higher_risk_scores(spark, sample, out_dir):
    result = models.late_payment_model(spark, sample, out_dir=out_dir).collect()
    assert all(
        (row.was_late is None) == (row.pledge_date.year > 2025) for row in result
    )
    late_scores = [row.late_risk for row in result if row.was_late]
    on_time_scores = [row.late_risk for row in result if row.was_late is False]
    auc = fmean((a > b) + (a == b) / 2 for a in late_scores for b in on_time_scores)
    assert auc > 0.7
    assert read_evaluation(spark, out_dir).area_under_roc == pytest.approx(auc)

    is_holdout = (F.year("pledge_date") >= 2025) & (F.col("pledge_amt") > 0)
    masked_df = Tables(spark, sample).contributions.withColumns(
        {
            "paid_amt": F.when(~is_holdout, F.col("paid_amt")),
            "donor_name": F.concat(F.lit("\xa0"), "donor_name"),
        }
    )
    expected_risks = sorted(row.late_risk for row in result)
    saved_model = load_model(get_current_release(spark, out_dir))
    for model in (saved_model, late_payments.train(masked_df, 2025)):
        rescored = rows(
            late_payments.score(model, masked_df.where(is_holdout)), "late_risk"
        )
        assert sorted(risk for (risk,) in rescored) == pytest.approx(expected_risks)


def test_pledge_is_on_time_if_fully_paid_within_90_days(spark):
    pledge = {"pledge_amt": Decimal(5), "pledge_date": datetime(2025, 1, 1)}
    payments = [
        {"paid_amt": Decimal(5), "paid_date": datetime(2025, 4, 1, 23, 59)},
        {"paid_amt": Decimal(5), "paid_date": datetime(2025, 4, 2)},
        {"paid_amt": Decimal("4.99"), "paid_date": datetime(2025, 1, 1)},
        {"paid_amt": Decimal(5)},
    ]
    df = make_df(
        spark, "fund_contributions", (pledge | payment for payment in payments)
    )
    outcomes = [late for (late,) in df.select(late_payments.is_late()).collect()]
    assert outcomes == [False, True, True, True]


def generate_synthetic_projects(
    sector_sizes: dict[str, int], vocab_size: int, words_per_project: int
) -> list[dict]:
    """Generate projects with long summaries that end in synthetic sector-specific words."""
    rng = random.Random(4)
    suffixes = ["".join(letters) for letters in product("abcdefgh", repeat=3)][
        :vocab_size
    ]
    return [
        {
            "chf_project_code": f"{sector} {index}",
            "sector_name": sector,
            "project_summary": "a usual preamble " * 200
            + " ".join(
                sector + suffix for suffix in rng.sample(suffixes, words_per_project)
            ),
        }
        for sector, size in sector_sizes.items()
        for index in range(size)
    ]


@pytest.mark.parametrize(
    ("water", "vocabulary", "used"),
    [(100, 5, 4), (500, 5, 4), (100, 500, 40)],
    ids=["even", "one large theme", "many telling words"],
)
def test_recovers_synthetic_topics_at_end_of_long_texts(spark, water, vocabulary, used):
    records = generate_synthetic_projects(
        {"water": water, "health": 100, "school": 100}, vocabulary, used
    )
    projects_df = make_df(spark, "fund_projects", [*records, {}])
    scored_df = topics.score(topics.train(projects_df), projects_df)
    assert topics.evaluate(scored_df).first().sector_purity > 0.95
    for sector, topic_no, label in set(
        rows(scored_df, "sector_name", "topic_no", "topic_words")
    ):
        assert label.startswith(sector) if sector else topic_no == 0


def test_topics_do_not_depend_on_partitioning(spark, sample):
    projects_df = Tables(spark, sample).projects.where("allocation_year >= 2025")
    model_a, model_b = (
        topics.train(projects_df.repartition(count)) for count in (17, 23)
    )
    assert model_a.labels == model_b.labels
    assert model_a.centres.tolist() == model_b.centres.tolist()


def test_topics_align_with_sectors_and_shares_sum_to_one_per_fund(
    spark, sample, out_dir
):
    result = models.activity_topics(spark, sample, out_dir=out_dir)
    assert read_evaluation(spark, out_dir).sector_purity > 0.45
    for _, share in rows(result.groupBy("pooled_fund_id").sum("budget_share")):
        assert share == pytest.approx(1)
    labels = topics.load(get_current_release(spark, out_dir)).labels
    assert len(labels) == topics.TOPIC_COUNT
    assert set(rows(result, "topic_no", "topic_words")) - {(0, "")} == set(
        enumerate(labels, 1)
    )


def test_edge_case_rows_get_valid_predictions(spark, awkward):
    projects = stored(awkward, "fund_projects")
    predicted_sectors = rows(
        models.project_sector_classifier(spark, awkward), "predicted_sector"
    )
    eligible = [
        p for p in projects if p["allocation_year"] == 2026 or p["sector_name"] is None
    ]
    assert len(predicted_sectors) == len(eligible)
    assert {sector for (sector,) in predicted_sectors} <= {
        p["sector_name"] for p in projects
    } - {None}

    predicted_budgets = rows(
        models.project_budget_model(spark, awkward), "expected_budget"
    )
    assert len(predicted_budgets) == sum(p["allocation_year"] == 2026 for p in projects)
    assert all(0 < predicted < math.inf for (predicted,) in predicted_budgets)

    risks = rows(models.late_payment_model(spark, awkward), "late_risk")
    assert risks
    assert all(0 <= risk <= 1 for (risk,) in risks)

    tables = Tables(spark, awkward)
    scored_count = sum(
        count
        for (count,) in rows(models.activity_topics(spark, awkward), "project_rows")
    )
    assert (
        scored_count
        == get_linked_projects(
            tables.projects, tables.contributions, DEFAULT_SCOPE
        ).count()
    )


@pytest.mark.parametrize("years", [[2026], [2020, 2026]])
def test_models_handle_zero_or_one_training_example(spark, out_dir, years):
    project = {"sector_name": "Water", "budget": Decimal(50), "pooled_fund_id": 1}
    projects_df = make_df(
        spark, "fund_projects", (project | {"allocation_year": y} for y in years)
    )
    pledges = [
        {"pledge_amt": Decimal(5), "pledge_date": datetime(year, 1, 1)}
        for year in years
    ]
    contributions_df = make_df(spark, "fund_contributions", pledges)

    sector = (
        sectors.publish(projects_df, f"{out_dir}/s", 2026).table(PREDICTIONS).first()
    )
    budget = (
        budgets.publish(projects_df, f"{out_dir}/b", 2026).table(PREDICTIONS).first()
    )
    risk = (
        late_payments.publish(contributions_df, f"{out_dir}/l", 2026)
        .table(PREDICTIONS)
        .first()
    )
    actual = (
        sector.predicted_sector,
        budget.expected_budget,
        budget.is_unusual,
        risk.late_risk,
    )
    if 2020 in years:
        assert actual == ("Water", pytest.approx(50), False, 1.0)
    else:
        assert actual == (None, None, False, late_payments.DECISION_THRESHOLD)


def test_empty_input_produces_no_topics(spark, empty):
    assert models.activity_topics(spark, empty).isEmpty()
