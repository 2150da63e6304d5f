"""Check that stored tables stay consistent across repeated, reordered and interrupted runs."""

from dataclasses import replace

import pytest

from commonpot.jobs import maintenance
from commonpot.jobs.refresh import STAGES, RefreshRun
from commonpot.settings import DEFAULT_SCOPE
from commonpot.sinks.releases import get_current_release, start_draft
from commonpot.sources.tables import Tables
from tests.helpers import rows


@pytest.fixture
def tables(spark, awkward):
    return Tables(spark, awkward)


def snapshot_tables(store):
    return {name: rows(store.table(name)) for name in store.tables}


def test_interrupted_merge_leaves_store_unchanged(spark, tables, out_dir):
    before = snapshot_tables(
        maintenance.create_contribution_store(tables.contributions, out_dir)
    )
    maintenance.apply_updates(start_draft(spark, out_dir, amend=True), tables.updates)
    assert snapshot_tables(get_current_release(spark, out_dir)) == before


def test_resumed_refresh_matches_uninterrupted_run(tables, out_dir):
    baseline = RefreshRun(tables, f"{out_dir}/unbroken", DEFAULT_SCOPE)
    baseline.run()

    interrupted = RefreshRun(tables, f"{out_dir}/resumed", DEFAULT_SCOPE, "monday")
    interrupted.run(hold_at="combined_summary")
    with pytest.raises(FileNotFoundError):
        interrupted.published("combined_summary")
    resumed = RefreshRun(tables, f"{out_dir}/resumed", DEFAULT_SCOPE, "monday")
    resumed.run()
    resumed.run()
    assert rows(resumed.report(), "stage_no", "attempt_no") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
    for stage in STAGES:
        assert rows(resumed.published(stage)) == rows(baseline.published(stage))

    prior_year_run = replace(resumed, scope=replace(DEFAULT_SCOPE, year=2025))
    prior_year_run.run()
    assert rows(prior_year_run.report(), "attempt_no") == [(1,)] * 4
    assert set(
        rows(prior_year_run.published("donor_contributions"), "fiscal_year")
    ) == {(2025,)}
