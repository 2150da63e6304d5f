"""Skew-resistant window functions over the ordered rows of each key.

A window partitioned by key sends all of a key's rows to one task, which stalls on hot keys.
Here rows are range-partitioned by (key, order) into similarly sized blocks, so a hot key spans many
blocks. The window is evaluated within each block. Only a block's first and last keys can extend
into other blocks; applying the same window to one summary row per boundary key and block supplies
the cross-block part of the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from commonpot.operators.linking import get_distinct_keys
from commonpot.operators.scaling import checkpoint, prepare_lookup
from commonpot.operators.selection import filter_not_null

_BLOCK = "_block"

# An as-of join starts with periods of about a day (in microseconds) and shortens them until no key
# has more than EVENTS_PER_PERIOD events in any period.
_MAX_PERIOD_LENGTH = 64**6
EVENTS_PER_PERIOD = 256


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be computed block by block.

    Attributes:
        value: The input expression.
        over: Applies the function to an expression over a window.
        summarize: Aggregates an expression into a block summary, given the row ordering.
        merge: Combines the within-block result with the cross-block result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def previous_non_null(value: Column) -> BlockWindowFunction:
    """Build a window function that returns the last non-null value before the current row."""
    return BlockWindowFunction(
        value,
        over=lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda col, order: F.max_by(col, F.when(col.isNotNull(), order)),
    )


def next_value(value: Column) -> BlockWindowFunction:
    """Build a window function that returns the next row's value. `value` must never be null."""
    return BlockWindowFunction(
        value, over=lambda col, window: F.lead(col).over(window), summarize=F.min_by
    )


def preceding_sum(value: Column) -> BlockWindowFunction:
    """Build a window function that sums the preceding values, returning 0 if there are none."""
    return BlockWindowFunction(
        value,
        over=lambda col, window: F.sum(col).over(_preceding_rows_frame(window)),
        summarize=lambda col, _: F.sum(col),
        merge=lambda within, across: F.zeroifnull(within) + F.zeroifnull(across),
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Sequences:
    """Rows range-partitioned into blocks, ascending within each key. The order must have no ties."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    edge_keys: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Range-partition rows into blocks, checkpointed because Spark samples the boundaries."""
        partitioned_df = df.repartitionByRange(*keys, *order)
        blocks = checkpoint(partitioned_df.withColumn(_BLOCK, F.spark_partition_id()))
        key_bounds = F.array(F.min(F.struct(*keys)), F.max(F.struct(*keys))).alias(
            "ends"
        )
        edge_keys = (
            blocks.groupBy(_BLOCK)
            .agg(key_bounds)
            .select(F.explode("ends").alias("_key"))
        )
        return cls(blocks, keys, order, checkpoint(edge_keys))

    @property
    def rows(self) -> DataFrame:
        """The rows without the block ID, including any columns added by `look`."""
        return self.blocks.drop(_BLOCK)

    def where(self, condition: Column) -> "Sequences":
        """Filter rows for later window functions. Checkpointed because `look` reads them twice."""
        return replace(self, blocks=checkpoint(self.blocks.where(condition)))

    def look(self, **window_funcs: BlockWindowFunction) -> "Sequences":
        """Add one column per window function, named after its keyword argument."""
        block_window = Window.partitionBy(*self.keys, _BLOCK).orderBy(*self.order)
        windowed_df = self.blocks.withColumns(
            {
                name: func.over(func.value, block_window)
                for name, func in window_funcs.items()
            }
        ).withColumn("_key", F.struct(*self.keys))
        # Safe to broadcast: the cross-block results have at most two rows per block.
        joined_df = windowed_df.join(
            F.broadcast(self._across_blocks(window_funcs)), ["_key", _BLOCK], "left"
        )
        merged_cols = (
            func.merge(F.col(name), F.col(f"_across.{name}")).alias(name)
            for name, func in window_funcs.items()
        )
        return replace(
            self, blocks=joined_df.select(*self.blocks.columns, *merged_cols)
        )

    def _across_blocks(self, window_funcs: dict[str, BlockWindowFunction]) -> DataFrame:
        """Compute the cross-block window results for keys that span multiple blocks."""
        sort_key = F.struct(*self.order)
        is_boundary_key = F.struct(*self.keys) == F.col("_key")
        boundary_rows = self.blocks.join(
            F.broadcast(self.edge_keys), is_boundary_key, "left_semi"
        )
        summaries = boundary_rows.groupBy(*self.keys, _BLOCK).agg(
            *(
                func.summarize(func.value, sort_key).alias(name)
                for name, func in window_funcs.items()
            )
        )
        key_window = Window.partitionBy(*self.keys)
        cross_block_cols = (
            func.over(F.col(name), key_window.orderBy(_BLOCK)).alias(name)
            for name, func in window_funcs.items()
        )
        return summaries.select(
            F.struct(*self.keys).alias("_key"),
            _BLOCK,
            F.struct(*cross_block_cols).alias("_across"),
            F.count("*").over(key_window).alias("_block_count"),
        ).where(F.col("_block_count") > 1)


def as_of_join(
    df: DataFrame, events: DataFrame, key: str, row_time_col: str, event_time_col: str
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's time.

    `events` must have at most one row per key and time; times are integers or TIMESTAMP_NTZ.
    Unmatched rows get nulls. Times are bucketed into periods, and only the periods are sorted.
    Each period holds a small array of its events plus the latest earlier event, so rows are matched
    with a single equi-join on key and period.
    """
    event_cols = [column for column in events.columns if column != key]
    event_struct = F.struct(F.col(event_time_col).alias("_time"), *event_cols)
    valid_events = checkpoint(
        filter_not_null(events, key, event_time_col).select(
            key,
            _time_to_ordinal(events, event_time_col).alias("_ticks"),
            event_struct.alias("_event"),
        )
    )
    period_length = _MAX_PERIOD_LENGTH

    def floor_to_period(ticks: Column) -> Column:
        return (ticks - F.pmod(ticks, F.lit(period_length))).alias("_period")

    def has_oversized_period() -> bool:
        event_counts = valid_events.groupBy(
            key, floor_to_period(F.col("_ticks"))
        ).count()
        return not event_counts.where(F.col("count") > EVENTS_PER_PERIOD).isEmpty()

    while period_length > 1 and has_oversized_period():
        period_length //= 64
    bucketed_df = df.withColumn(
        "_period", floor_to_period(_time_to_ordinal(df, row_time_col))
    )
    periods = (
        valid_events.groupBy(key, floor_to_period(F.col("_ticks")))
        .agg(F.collect_list("_event").alias("_events"))
        .join(get_distinct_keys(bucketed_df, key, "_period"), [key, "_period"], "full")
    )
    period_sequences = Sequences.of(periods, [key], ["_period"])
    candidate_events = F.array_append(
        F.coalesce("_events", F.array()), F.col("_before")
    ).alias("_events")
    period_events = period_sequences.look(
        _before=previous_non_null(F.array_max("_events"))
    ).rows
    latest_event = F.array_max(
        F.filter("_events", lambda event: event["_time"] <= F.col(row_time_col))
    )
    return (
        bucketed_df.join(
            prepare_lookup(period_events.select(key, "_period", candidate_events)),
            [key, "_period"],
            "left",
        )
        .withColumn("_latest", latest_event)
        .select(
            *df.columns,
            *(F.col("_latest")[column].alias(column) for column in event_cols),
        )
    )


def _time_to_ordinal(df: DataFrame, time_col: str) -> Column:
    """Convert a time column to an order-preserving bigint, independent of the session time zone."""
    if not isinstance(df.schema[time_col].dataType, TimestampNTZType):
        return F.col(time_col).cast("bigint")
    seconds = (F.col(time_col) - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def with_rank(
    materialized_df: DataFrame, key: str, measure: str, output_col: str
) -> DataFrame:
    """Rank rows within each key by a non-null measure, descending. Ties share a rank.

    The input is read twice, so pass a materialized DataFrame.
    """
    value_counts = materialized_df.groupBy(key, measure).agg(
        F.count("*").alias("_tied")
    )
    ordered_counts = Sequences.of(
        value_counts.withColumn("_depth", -F.col(measure)), [key], ["_depth"]
    )
    ranks = ordered_counts.look(_ahead=preceding_sum(F.col("_tied"))).rows.select(
        key, measure, (F.col("_ahead") + 1).alias(output_col)
    )
    return materialized_df.join(ranks, [key, measure]).select(
        *materialized_df.columns, output_col
    )
