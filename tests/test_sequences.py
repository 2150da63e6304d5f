"""Tests that sequence operators match window functions while splitting hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commonpot.operators.sequences import (
    Sequences,
    as_of_join,
    next_value,
    previous_non_null,
    preceding_sum,
    with_rank,
)
from tests.helpers import rows

ROW_COUNT = 3000


@pytest.fixture(autouse=True)
def many_blocks(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "30",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return skewed rows: half share one key, a quarter have a null key, most values are null."""
    row_id = F.col("id")
    return spark.range(ROW_COUNT).select(
        F.when(row_id % 2 == 0, 7).when(row_id % 4 == 1, row_id % 300).alias("key"),
        F.hash(row_id).alias("time"),
        row_id,
        F.when(row_id % 211 < 2, row_id).alias("value"),
    )


def test_sequence_operators_match_native_window_functions(skewed):
    value = F.col("value")
    actual = Sequences.of(skewed, ["key"], ["time", "id"]).look(
        last=previous_non_null(value),
        so_far=preceding_sum(value),
        next_id=next_value(F.col("id")),
    )
    key_window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "*",
        F.last(value, ignorenulls=True).over(preceding_window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.lead("id").over(key_window),
    )
    assert rows(actual.rows) == rows(expected)


def test_next_value_skips_blocks_emptied_by_filter(skewed):
    has_value = F.col("value").isNotNull()
    actual = (
        Sequences.of(skewed, ["key"], ["id"])
        .where(has_value)
        .look(next_id=next_value(F.col("id")))
    )
    next_id = F.lead("id").over(Window.partitionBy("key").orderBy("id"))
    assert rows(actual.rows) == rows(skewed.where(has_value).select("*", next_id))


def test_hot_key_is_split_into_small_blocks(skewed):
    block_sizes = (
        Sequences.of(skewed, ["key"], ["time", "id"]).blocks.groupBy("_block").count()
    )
    assert max(rows(block_sizes, "count")) < (ROW_COUNT / 10,)


def test_with_rank_matches_native_rank(skewed):
    scores = skewed.dropna(subset="key").select(
        "key", "id", (F.col("time") % 400).alias("score")
    )
    expected = F.rank().over(Window.partitionBy("key").orderBy(F.desc("score")))
    assert rows(with_rank(scores, "key", "score", "rank")) == rows(
        scores.select("*", expected)
    )


def test_as_of_join_matches_events_in_earlier_blocks(spark):
    events = [
        (1, 10, "a"),
        (1, 900, "b"),
        (1, None, "undated"),
        (None, 0, "keyless"),
        (3, 0, "c"),
    ]
    left_rows = [(1, time) for time in range(1000)] + [
        (1, 10),
        (1, None),
        (None, 50),
        (2, 50),
    ]
    joined = as_of_join(
        spark.createDataFrame(left_rows, "key int, asked_at int"),
        spark.createDataFrame(events, "key int, happened_at int, name string"),
        "key",
        "asked_at",
        "happened_at",
    )
    assert joined.count() == len(left_rows)
    for key, as_of_time, *matched_event in joined.collect():
        if key != 1 or as_of_time is None or as_of_time < 10:
            assert matched_event == [None, None]
        else:
            assert matched_event == ([10, "a"] if as_of_time < 900 else [900, "b"])


def test_as_of_join_handles_dense_events(spark):
    key, time = F.lit(1).alias("key"), F.col("id")
    events = spark.range(-3000, 3000, 3).select(key, time.alias("happened_at"))
    left_df = spark.range(-3000, 3000, 7).select(key, time.alias("asked_at"))
    joined = as_of_join(left_df, events, "key", "asked_at", "happened_at")
    assert rows(joined) == [
        (1, time, time - time % 3) for time in range(-3000, 3000, 7)
    ]
