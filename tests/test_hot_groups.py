"""Splitting hot groups must balance the work and change no result."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, when

from fleettrail.operators.frames import top_n_per_group, with_row_index
from fleettrail.operators.ordered_groups import SLICE, OrderedGroups, Running, Span
from fleettrail.operators.percentiles import WEIGHT, exact_percentiles
from fleettrail.operators.skew import (
    MAX_GROUP_ROWS_KEY,
    HotGroups,
    mark_duplicate_keys,
    salted_join,
)
from tests.support import assert_same_rows, frame, physical_plan, collect_tuples, values


@pytest.fixture
def rows(spark):
    """Two hot keys, one of them null, with ties and nulls in the order and nulls in the value."""
    rng = random.Random(3)
    times = [None, *range(40)]
    amounts = [None, None, *range(-5, 6)]
    made = [
        (
            seq,
            rng.choice([1, 1, None, 10 + seq % 50]),
            rng.choice(times),
            rng.choice(amounts),
        )
        for seq in range(400)
    ]
    return frame(spark, "seq bigint, key int, time int, amount bigint", made)


def max_partition_size(result) -> int:
    return max(result.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect())


@pytest.mark.parametrize("nulls_last", [False, True])
@pytest.mark.parametrize("limit", [4, 60])
def test_split_windows_equal_whole_windows(rows, setting, limit, nulls_last):
    setting(MAX_GROUP_ROWS_KEY, limit)
    whole = OrderedGroups(["key"], ["time", "seq"], nulls_last)
    split = whole.fitted_to(rows)
    assert split.cuts is not None
    thinned = rows.filter("amount IS DISTINCT FROM 0 AND time IS DISTINCT FROM 7")

    def around(group):
        return {
            "before": lag("seq", 3).over(group),
            "after": lead("seq").over(group),
            "nearby": F.sum("amount").over(group.rowsBetween(-2, 3)),
        }

    running = {
        f"{kind.__name__}_{span.name}": kind(col("amount"), span)
        for kind in (Running.sum, Running.min, Running.max)
        for span in Span
    }

    def both_steps(groups):
        return collect_tuples(
            groups.with_running(groups.with_neighbours(thinned, around, 3), **running)
        )

    assert both_steps(split) == both_steps(whole)


def test_small_groups_are_not_cut(rows):
    assert OrderedGroups(["key"], ["seq"]).fitted_to(rows).cuts is None


def test_a_third_of_all_rows_at_one_instant_is_spread_out(spark, setting):
    setting(MAX_GROUP_ROWS_KEY, 1000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    table = spark.range(90_000).select(
        col("id").alias("seq"), key, lit(0).alias("time")
    )
    groups = OrderedGroups(["key"], ["time", "seq"]).fitted_to(table)
    assert (
        groups.sliced(table)
        .groupBy("key", SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2500
    )
    assert max_partition_size(groups.with_previous(table, "seq")) < 18_000
    assert (
        max_partition_size(
            mark_duplicate_keys(table, ["key"], HotGroups.find(table, ["key"]))
        )
        < 18_000
    )


def test_repeats_are_found_with_nulls_matching(rows, any_split):
    marked = mark_duplicate_keys(rows, ["key"], HotGroups.find(rows, ["key"]))
    keys = values(rows, "key")
    assert values(marked, "repeated") == [keys.count(key) > 1 for key in keys]


def test_one_sample_finds_the_hot_groups_of_each_set_of_keys(rows, setting):
    setting(MAX_GROUP_ROWS_KEY, 30)
    by_key, by_seq, by_half = HotGroups.find_each(
        rows.withColumn("half", when(col("seq") < 200, 0)),
        ["key"],
        ["seq"],
        ["half", "key"],
    )
    assert set(collect_tuples(by_key.keys)) == {(1,), (None,)}
    assert by_seq is None
    assert set(collect_tuples(by_half.keys)) == {
        (0, 1),
        (0, None),
        (None, 1),
        (None, None),
    }
    assert (
        by_key.estimated_rows
        == by_half.estimated_rows
        == rows.filter("key = 1 OR key IS NULL").count()
    )


def test_salted_join_equals_plain_join(spark, rows, any_split):
    labels = frame(
        spark, "key int, label string", [(1, "a"), (1, "b"), (None, "c"), (12, "d")]
    )
    assert collect_tuples(
        salted_join(rows, labels, ["key"], rows.seq)
    ) == collect_tuples(rows.join(labels, "key"))


def test_percentiles_equal_numpys(rows, any_split):
    known = rows.filter("time IS NOT NULL")
    shares = {"least": 0.0, "median": 0.5, "p95": 0.95, "most": 1.0}
    groups = {}
    for key, time in collect_tuples(known, "key", "time"):
        groups.setdefault(key, []).append(time)
    assert_same_rows(
        collect_tuples(
            exact_percentiles(known, ["key"], "time", shares, [F.sum(WEIGHT)])
        ),
        [
            (key, len(times), *np.quantile(times, [*shares.values()]))
            for key, times in groups.items()
        ],
    )


def test_first_rows_are_trimmed_before_the_shuffle(rows):
    firsts = top_n_per_group(rows, ["key"], ["seq"], 2)
    assert (
        values(firsts.filter("key = 1"), "seq")
        == values(rows.filter("key = 1"), "seq")[:2]
    )
    assert "2, Partial" in physical_plan(firsts).partition("Exchange")[2]


def test_positions_run_across_partitions(spark):
    with_gaps = spark.range(0, 1000, numPartitions=10).filter(
        "id NOT BETWEEN 200 AND 499"
    )
    assert values(with_row_index(with_gaps), "position", by="id") == list(range(700))
    assert with_row_index(with_gaps.limit(0)).count() == 0
