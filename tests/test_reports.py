"""Test report business rules on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from commonpot.operators.instalments import flatten
from commonpot.operators.linking import FUND_ID, FUND_NAME, get_linked_projects
from commonpot.operators.names import with_base_country, with_country
from commonpot.operators.selection import filter_donor_year
from commonpot.plans import (
    crosswalk,
    donors,
    funding,
    global_fund,
    maps,
    projects,
    quality,
    summary,
    trends,
)
from commonpot.settings import Scope
from commonpot.sources.lookups import build_alias_table, build_announcement_table
from tests.helpers import make_df, rows

SCOPE = Scope(
    donor="Elan", global_donor="Kingdom of Elan", year=2030, donor_label="ELN"
)


def make_contribution(fund_id, fund_name, pledged, paid, **overrides):
    return {
        "contribution_code": "C",
        "donor_name": "Elan",
        "fiscal_year": 2030,
        FUND_ID: fund_id,
        FUND_NAME: fund_name,
        "pledge_amt": pledged,
        "paid_amt": paid,
    } | overrides


def project(fund_id, fund_name, budget, **overrides):
    allocation = {"allocation_year": 2030, FUND_ID: fund_id, FUND_NAME: fund_name}
    return {"chf_project_code": "P", "budget": budget} | allocation | overrides


@pytest.fixture(scope="module")
def contributions(spark):
    records = [
        make_contribution(1, "Aland", 100, 85, donor_name="\tElan\xa0"),
        make_contribution(1, "Oldland", 100, None, contribution_code=None),
        make_contribution(2, "Borea (RhPF)", 40, 40),
        make_contribution(3, "Corvo", 0, 50),
        make_contribution(4, None, 7, 7),
        make_contribution(5, "Waitland", 9, 9, donor_name="ELAN"),
        make_contribution(5, "Waitland", 9, 9, fiscal_year=2029),
    ]
    return make_df(spark, "fund_contributions", records)


@pytest.fixture(scope="module")
def approved(spark):
    records = [
        project(1, "Aland", 10),
        project(1, "Aland", 20, allocation_year=2029),
        project(2, "Borea", 30),
        project(4, "Dropland", 50),
        project(5, "Waitland", 70),
    ]
    return make_df(spark, "fund_projects", records)


@pytest.fixture(scope="module")
def announcements(spark):
    first_df = build_announcement_table(
        spark, ["Aland", "Dropland"], "first", date(2029, 12, 1)
    )
    second_countries = ["Aland", "Borea", "Waitland", "Waitland"]
    return first_df.union(
        build_announcement_table(spark, second_countries, "second", date(2030, 5, 1))
    )


@pytest.fixture(scope="module")
def aliases(spark):
    return build_alias_table(
        spark, {"country": {"Oldland": "Aland", "Eldest": "Oldland"}}
    )


@pytest.fixture(scope="module")
def global_flat(spark):
    record = {
        "donor": "Kingdom of Elan ",
        "contribution_year": 2030,
        "pledges": [{"entry_date": datetime(2030, 1, 1)}, None, {"amount_usd": 100}],
        "receipts": [{"amount_usd": 60}, {"amount_usd": 25}],
        "writeoffs": [{"amount_usd": 10}],
    }
    return flatten(make_df(spark, "global_contributions", [record]))


def test_derives_country_and_base_country_from_fund_name(spark, aliases):
    cases = {
        None: ("", None),
        " Oldland ": ("Aland", "Aland"),
        "(x) A": ("A", ""),
        "A (x (y))": ("A)", "A"),
        "A (x) B": ("A B", "A"),
        "Eldest (x)": ("Oldland", "Oldland"),
        "oldland": ("oldland", "oldland"),
    }
    names_df = spark.createDataFrame([(name,) for name in cases], f"{FUND_NAME} string")
    result = with_base_country(
        with_country(names_df, aliases), aliases, FUND_NAME, "base"
    )
    assert rows(result) == [(name, *countries) for name, countries in cases.items()]


def test_crosswalk_joins_on_fund_id_and_requires_pledge(
    contributions, approved, announcements, aliases
):
    result = crosswalk.country_crosswalk(
        contributions, approved, announcements, aliases, SCOPE
    )
    assert result.collect() == [
        ("Aland", True, True, "Aland; Oldland", 200, 85, 1, 1, 10, True, 1),
        ("Borea", False, True, "Borea (RhPF)", 40, 40, 1, 1, 30, True, 2),
        ("Corvo", None, None, "Corvo", 0, 50, 1, 0, 0, False, 3),
        ("Dropland", True, False, None, 0, 0, 0, 1, 50, False, 4),
        ("Waitland", False, True, None, 0, 0, 0, 0, 0, False, 5),
    ]


def test_annotated_crosswalk_joins_on_name_and_uses_last_matching_note(
    spark, contributions, approved, announcements, aliases
):
    rules_df = spark.createDataFrame(
        [(2, "fund_names", "RhPF", "late"), (1, "country", "Borea", "early")],
        "rule_id bigint, match_on string, match_text string, note string",
    )
    result = crosswalk.build_annotated_crosswalk(
        contributions, approved, announcements, aliases, rules_df, SCOPE
    )
    checkmark_totals = ("2 countries", "3 countries", "3 funds")
    assert result.collect() == [
        (1, "Aland", "✓", "✓", "✓", 200, 85, 1, "Aland; Oldland", 1, 10, ""),
        (2, "Corvo", "", "", "✓", 0, 50, 1, "Corvo", 0, 0, ""),
        (3, "Borea", "", "✓", "✓", 40, 40, 1, "Borea (RhPF)", 0, 0, "late"),
        (4, "Dropland", "✓", "", "", 0, 0, 0, None, 0, 0, ""),
        (5, "Waitland", "", "✓", "", 0, 0, 0, None, 0, 0, ""),
        (6, "TOTAL", *checkmark_totals, 240, 175, 3, "", 1, 10, ""),
    ]
    formatted = rows(crosswalk.format_crosswalk(result))
    assert formatted[-1] == (
        6,
        "TOTAL",
        *checkmark_totals,
        "$240",
        "$175",
        "3",
        "",
        "1",
        "$10",
        "",
    )


def test_total_paid_ratio_is_ratio_of_sums(contributions):
    ratios_df = funding.compute_paid_ratios(filter_donor_year(contributions, SCOPE))
    assert funding.format_paid_ratios(ratios_df).collect() == [
        (1, "Aland", "$100", "$85", "1", "85%"),
        (2, "Corvo", "$0", "$50", "1", None),
        (3, "Borea (RhPF)", "$40", "$40", "1", "100%"),
        (4, "Oldland", "$100", "$0", "0", "0%"),
        (5, "TOTAL", "$240", "$175", "3", "73%"),
    ]


def test_padded_donor_name_matches_in_aggregate_but_not_listing(contributions):
    assert ("Aland",) in rows(
        funding.aggregate_funding_by_fund(contributions, SCOPE), "fund"
    )
    assert ("Aland",) not in rows(
        funding.list_contributions(contributions, SCOPE), FUND_NAME
    )


def test_summary_includes_unfunded_second_announcement_countries_and_ignores_write_offs(
    contributions, global_flat, announcements, aliases
):
    donor_df = filter_donor_year(contributions, SCOPE)
    assert summary.combined_summary(
        donor_df, global_flat, announcements, aliases
    ).collect() == [
        (1, "Aland", 100, 85, 15, 1, True, True),
        (2, "CERF", 100, 60, 40, 0, True, True),
        (3, "Corvo", 0, 50, -50, 1, False, False),
        (4, "Borea (RhPF)", 40, 40, 0, 1, False, True),
        (5, "Oldland", 100, 0, 100, 0, True, True),
        (6, "Waitland", 0, 0, 0, 0, False, True),
    ]


def test_donor_metrics_count_rows_without_code_and_deduct_write_offs(global_flat):
    assert global_fund.compute_donor_metrics(global_flat, SCOPE).collect() == [
        (1, "ELN CERF contribution records", 1),
        (2, "ELN pledged amount", 100),
        (3, "ELN committed amount", 0),
        (4, "ELN received / paid amount", 60),
        (5, "ELN writeoff amount", 10),
        (6, "ELN outstanding amount", 30),
    ]


def test_mappable_funds_exclude_total_and_global_fund_but_keep_null_names(spark):
    funds_df = spark.createDataFrame(
        [("TOTAL",), ("CERF",), ("cerf",), (None,)], "fund string"
    )
    assert rows(maps.filter_mappable_funds(funds_df)) == [(None,), ("cerf",)]


@pytest.mark.parametrize(
    ("link", "budgets"), [(FUND_ID, [10, 30, 50]), (FUND_NAME, [10])]
)
def test_duplicate_contributions_do_not_duplicate_projects(
    contributions, approved, link, budgets
):
    linked_df = get_linked_projects(
        approved, contributions.union(contributions), SCOPE, link
    )
    assert [budget for (budget,) in rows(linked_df, "budget")] == budgets


def test_top_organizations_break_ties_by_name_ascending(spark):
    budgets = {"b": 5, "a": 5, "Z": 5, "c": 9}
    records = [
        project(1, "Aland", budget, organization_name=name, organization_type="Charity")
        for name, budget in budgets.items()
    ]
    top_df = projects.get_top_organizations(
        make_df(spark, "fund_projects", records), count=3
    )
    assert rows(top_df, "row_no", "organization_name") == [(1, "c"), (2, "Z"), (3, "a")]


def test_year_without_contributions_counts_as_lapse_but_is_excluded_from_trend(spark):
    paid_by_year = {2024: 10, 2025: 20, 2028: 50, 2030: 1}
    records = [
        make_contribution(1, "Aland", 1, amount, fiscal_year=year)
        for year, amount in paid_by_year.items()
    ]
    df = make_df(spark, "fund_contributions", records)
    assert rows(trends.forecast_linear_trend(df, 2030)) == [("Elan", 3, 10.0, 70.0, 1)]
    assert rows(
        trends.compute_contribution_trends(df), "cumulative_paid", "growth"
    ) == [
        (10, None),
        (30, 1.0),
        (80, None),
        (81, None),
    ]
    assert rows(donors.compute_donor_retention(df).drop(FUND_ID)) == [
        (2024, 0, 1, 0, 0),
        (2025, 1, 0, 0, 0),
        (2026, 0, 0, 0, 1),
        (2028, 0, 0, 1, 0),
        (2029, 0, 0, 0, 1),
        (2030, 0, 0, 1, 0),
    ]


def test_project_versions_are_distinguished_by_null_position_and_microseconds(spark):
    timestamp = datetime(2030, 1, 1)
    variants = [
        {"project_title": "x"},
        {"project_status": "x"},
        {"approval_date": timestamp},
        {"approval_date": timestamp.replace(microsecond=1)},
        {"latitude": 0.0},
        {"latitude": -0.0},
    ]
    df = make_df(
        spark,
        "fund_projects",
        (project(1, "Aland", 7, **variant) for variant in variants),
    )
    assert rows(quality.find_duplicate_project_codes(df)) == [("P", 6, 5, 7, 7, 35)]


def test_max_amounts_sum_without_precision_loss(spark):
    max_amount = Decimal("999999999999999999.99")
    df = make_df(
        spark,
        "fund_contributions",
        [make_contribution(1, "Aland", max_amount, -max_amount)] * 1000,
    )
    (fund,) = funding.compute_regional_totals(df, "Elan").collect()
    assert (fund.pledged, fund.paid, fund.outstanding) == (
        max_amount * 1000,
        max_amount * -1000,
        max_amount * 2000,
    )
