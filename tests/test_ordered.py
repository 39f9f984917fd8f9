"""Test that sliced windows match native Spark windows and spread skewed groups across tasks."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.frames import create_df, get_physical_plan
from wardlake.operators.ordered import (
    GroupTotal,
    LastBefore,
    NextValue,
    Rank,
    SumBefore,
    exact_percentiles,
    scan_groups,
    with_rank,
)

GROUPS = ["hot"] * 5 + [None] * 2 + ["null", "", 'quo"te']
POSITIONS = {
    "bigint": lambda n: n * 10**15,
    "string": lambda n: f"{n} é",
    "decimal(20,10)": lambda n: Decimal(n).scaleb(-10),
    "timestamp_ntz": lambda n: datetime(2025, 3, 9, 2, 30) + timedelta(microseconds=n),
}


@pytest.mark.parametrize("data_type", POSITIONS)
def test_scan_groups_matches_native_windows(slicing_spark, data_type):
    choice = random.Random(1).choice
    sort_keys = [None, *map(POSITIONS[data_type], range(-150, 150))]
    rows = [
        (choice(GROUPS), sort_key, n, choice([None] * 6 + [n]))
        for n, sort_key in enumerate(sort_keys)
    ]
    df = create_df(slicing_spark, f"key string, at {data_type}, n int, rare int", rows)
    n, rare = F.col("n"), F.col("rare")
    scans = {
        "sum": SumBefore(rare),
        "total": GroupTotal(n),
        "last": LastBefore(rare),
        "next": NextValue(n),
        "rank": Rank(),
    }

    ordered_window = Window.partitionBy("key").orderBy("at")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.zeroifnull(F.sum(rare).over(preceding_window)),
        F.sum(n).over(Window.partitionBy("key")),
        F.last(rare, ignorenulls=True).over(preceding_window),
        F.lead(n).over(ordered_window),
        F.rank().over(ordered_window),
    )
    assert_rows_equal(
        scan_groups(df, ["key"], ["at"], **scans),
        list(map(tuple, expected_df.collect())),
    )


def test_ties_share_a_rank_and_leave_a_gap(slicing_spark):
    values = random.Random(2).choices([0] * 10 + list(range(20)), k=400)
    ranked_df = with_rank(
        create_df(slicing_spark, "x int", [(x,) for x in values]), "x", "rank"
    )
    assert_rows_equal(
        ranked_df, [(x, 1 + sum(other > x for other in values)) for x in values]
    )


@pytest.mark.parametrize(
    "value", ["id", "if(id % 2 = 0, 0, id)"], ids=["distinct", "half equal"]
)
def test_large_group_is_distributed_across_partitions(slicing_spark, value):
    slicing_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    slicing_spark.conf.set("spark.sql.shuffle.partitions", "32")
    df = slicing_spark.range(0, 40_000, numPartitions=16).selectExpr(f"{value} AS x")
    partition_sizes_df = (
        with_rank(df, "x", "rank").groupBy(F.spark_partition_id()).agg(F.count("rank"))
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 10_000


def test_plan_stays_small_with_thousands_of_slice_boundaries(slicing_spark):
    slicing_spark.conf.set("spark.sql.shuffle.partitions", "2000")
    ranked_df = with_rank(slicing_spark.range(20_000), "id", "rank")
    assert len(get_physical_plan(ranked_df)) < 100_000
    assert ranked_df.filter("id + rank = 20000").count() == 20_000


def test_percentiles_are_interpolated_exactly(slicing_spark):
    rng = random.Random(3)
    samples = {"one": [7], "two": [1, 2], None: [rng.randrange(90) for _ in range(500)]}
    rows = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ]
    df = create_df(slicing_spark, "key string, x int", rows)
    actual = exact_percentiles(
        df, ["key"], "x", low=0.0, median=0.5, tail=0.9, high=1.0
    ).collect()
    assert len(actual) == len(samples)
    for key, count, *percentiles in actual:
        assert count == len(samples[key])
        expected = np.percentile(samples[key], [0, 50, 90, 100])
        assert list(map(float, percentiles)) == pytest.approx(expected)
