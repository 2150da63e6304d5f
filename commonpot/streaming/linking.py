"""Match a stream of projects to a stream of contributions, regardless of arrival order.

A stream-stream join would keep every project in state indefinitely, with all of the largest fund's
projects in one task. Instead, only projects that arrive before a matching contribution are buffered
in a pending table. Each is matched by the first batch that contains a contribution from the donor
for its fund and year. That batch looks up only those funds, and no other batch reads the table.
Unmatched projects always make up the majority of the table's rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.operators.linking import FUND_ID, get_distinct_keys, with_match_flag
from commonpot.operators.scaling import broadcast_if_small, checkpoint
from commonpot.operators.selection import filter_donor_all_years, filter_not_null
from commonpot.operators.totals import union_by_name
from commonpot.sinks.releases import DraftRelease
from commonpot.streaming.runner import StreamJob

MATCHED_TABLE = "matched_projects"
PENDING_TABLE = "early_projects"
SUPPORTED_FUNDS_TABLE = "supported_funds"

_JOIN_KEYS = ("allocation_year", FUND_ID)
_PROJECT_COLUMNS = ("chf_project_code", *_JOIN_KEYS, "organization_name", "budget")
# Manifest key for the number of projects that have been matched but remain in the pending table.
_RETRIED_PENDING_KEY = "recalled_early_projects"


def supported_projects(
    projects_df: DataFrame, contributions_df: DataFrame, donor: str, folder: str
) -> StreamJob:
    """Build a job that appends donor-supported projects to `matched_projects`.

    A project is appended once the donor has contributed to its fund for its allocation year.
    """
    donor_funds_df = filter_donor_all_years(contributions_df, donor).select(
        F.col("fiscal_year").alias("allocation_year"),
        FUND_ID,
        F.lit(False).alias("is_project"),
    )
    combined_df = union_by_name(
        projects_df.select(*_PROJECT_COLUMNS, F.lit(True).alias("is_project")),
        donor_funds_df,
    )
    return StreamJob(filter_not_null(combined_df, *_JOIN_KEYS), _link_batch, folder)


def _link_batch(draft: DraftRelease, batch: DataFrame) -> None:
    batch_funds_df = get_distinct_keys(batch.where(~F.col("is_project")), *_JOIN_KEYS)
    known_funds_df = (
        draft.table(SUPPORTED_FUNDS_TABLE)
        if SUPPORTED_FUNDS_TABLE in draft.tables
        else batch_funds_df.limit(0)
    )
    supported_funds_df = draft.write(
        SUPPORTED_FUNDS_TABLE, union_by_name(known_funds_df, batch_funds_df).distinct()
    )
    new_funds_df = checkpoint(supported_funds_df.subtract(known_funds_df))

    candidates_df = batch.where(F.col("is_project")).select(*_PROJECT_COLUMNS)
    if PENDING_TABLE in draft.tables and not new_funds_df.isEmpty():
        candidates_df = union_by_name(
            candidates_df, _fetch_pending_projects(draft, known_funds_df, new_funds_df)
        )
    flagged_df = checkpoint(
        with_match_flag(candidates_df, supported_funds_df, _JOIN_KEYS, "supported")
    )
    draft.append(MATCHED_TABLE, flagged_df.where(F.col("supported")).drop("supported"))
    draft.append(
        PENDING_TABLE,
        flagged_df.where(~F.col("supported")).drop("supported"),
        searched_by=_JOIN_KEYS,
    )


def _fetch_pending_projects(
    draft: DraftRelease, known_funds_df: DataFrame, new_funds_df: DataFrame
) -> DataFrame:
    """Fetch the pending projects of newly supported funds to retry matching them.

    They remain in the pending table until half of its rows have been matched. At that point, all
    projects not matched by an earlier batch are returned and the table is reset, so the number of
    rows rewritten never exceeds the number matched.
    """
    pending_df = draft.table(PENDING_TABLE)
    matched_df = draft.search(PENDING_TABLE, new_funds_df)
    retried_count = draft.details.pop(_RETRIED_PENDING_KEY, 0) + matched_df.count()
    if 2 * retried_count < pending_df.count():
        draft.details[_RETRIED_PENDING_KEY] = retried_count
        return matched_df
    draft.omit(PENDING_TABLE)
    return pending_df.join(
        broadcast_if_small(known_funds_df), list(_JOIN_KEYS), "left_anti"
    )
