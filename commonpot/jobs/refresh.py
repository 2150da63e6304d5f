"""Refresh pipeline from the source feeds to the map data, resumable after any interruption.

Each stage publishes to its own folder and records the run and attempt in its manifest. The
manifests hold all progress state, so a new process can resume where the previous one stopped.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonpot.functions.money import total
from commonpot.operators.instalments import flatten
from commonpot.operators.selection import filter_donor_year, filter_global_donor_year
from commonpot.operators.totals import union_by_name
from commonpot.plans import maps, summary
from commonpot.settings import Scope
from commonpot.sinks.releases import (
    get_current_release,
    find_release,
    publishing,
    start_draft,
)
from commonpot.sources.tables import Tables


@dataclass(frozen=True)
class RefreshRun:
    """A single run of the refresh pipeline.

    Attributes:
        tables: The source feeds.
        folder: Parent folder of the stage outputs.
        scope: The donor and year.
        run_id: Run identifier, such as the download date. Rerunning with the same id and scope
            resumes the run; changing either restarts from the first stage.
    """

    tables: Tables
    folder: str
    scope: Scope
    run_id: str = field(default_factory=lambda: uuid4().hex)

    def run(self, hold_at: str | None = None) -> None:
        """Run the stages that this run has not published yet.

        Args:
            hold_at: Write this stage but stop before publishing it, to test a change on real data
                without exposing it to readers.
        """
        if hold_at is not None and hold_at not in STAGES:
            raise ValueError(f"no stage is called {hold_at!r}, only {list(STAGES)}")
        attempt_no = self._count_attempt()
        for name, stage in STAGES.items():
            current_release = find_release(self._spark, self._folder_of(name))
            if current_release and current_release.details["run"] == self._identity:
                continue
            draft = start_draft(self._spark, self._folder_of(name))
            draft.write(name, stage.build(self))
            if name == hold_at:
                return
            draft.details.update(run=self._identity, attempt_no=attempt_no)
            draft.publish()

    def published(self, stage_name: str) -> DataFrame:
        """Read a stage's published table."""
        return get_current_release(self._spark, self._folder_of(stage_name)).table(
            stage_name
        )

    def report(self) -> DataFrame:
        """Return the attempt number, row count and paid total for each stage of a completed run."""
        stats_dfs = []
        for stage_no, (name, stage) in enumerate(STAGES.items(), start=1):
            release = get_current_release(self._spark, self._folder_of(name))
            stats_dfs.append(
                release.table(name).agg(
                    F.lit(stage_no).alias("stage_no"),
                    F.lit(name).alias("stage_name"),
                    F.lit(release.details["attempt_no"]).alias("attempt_no"),
                    F.count("*").alias("row_count"),
                    total(stage.paid_column).alias("paid_total"),
                )
            )
        return union_by_name(*stats_dfs)

    @property
    def _spark(self) -> SparkSession:
        return self.tables.spark

    @property
    def _identity(self) -> dict[str, str | int]:
        return {"id": self.run_id, **asdict(self.scope)}

    def _folder_of(self, stage_name: str) -> str:
        return f"{self.folder}/{stage_name}"

    def _count_attempt(self) -> int:
        with publishing(self._spark, f"{self.folder}/attempts", amend=True) as log:
            last_attempt = (
                log.details["attempt_no"]
                if log.details.get("run") == self._identity
                else 0
            )
            log.details.update(run=self._identity, attempt_no=last_attempt + 1)
        return last_attempt + 1


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its build function and the name of its paid amount column."""

    build: Callable[[RefreshRun], DataFrame]
    paid_column: str


def _build_donor_contributions(refresh: RefreshRun) -> DataFrame:
    return filter_donor_year(refresh.tables.contributions, refresh.scope)


def _build_global_donor_contributions(refresh: RefreshRun) -> DataFrame:
    return flatten(
        filter_global_donor_year(refresh.tables.global_contributions, refresh.scope)
    )


def _build_combined_summary(refresh: RefreshRun) -> DataFrame:
    return summary.combined_summary(
        refresh.published("donor_contributions"),
        refresh.published("global_donor_contributions"),
        refresh.tables.announcements,
        refresh.tables.aliases,
    )


def _build_map_table(refresh: RefreshRun) -> DataFrame:
    return maps.build_choropleth(
        refresh.published("combined_summary"), refresh.tables.aliases
    )


# Stages are listed in dependency order.
STAGES = {
    "donor_contributions": Stage(_build_donor_contributions, "paid_amt"),
    "global_donor_contributions": Stage(
        _build_global_donor_contributions, "received_amount_usd"
    ),
    "combined_summary": Stage(_build_combined_summary, "paid"),
    "map_table": Stage(_build_map_table, "paid"),
}
