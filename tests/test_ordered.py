"""Test window functions over range-partitioned groups against pure-Python reference results."""

import random
from collections import defaultdict
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallylake.operators.ordered import (
    MAX_UNSLICED_ROWS_KEY,
    OrderedGroups,
    lead,
    lag,
    row_number,
    running_max,
    running_min,
    running_sum,
)
from tallylake.sources.tables import create_local_df
from tests.helpers import assert_same_rows, settings, collect_tuples


@pytest.fixture(scope="module")
def values_by_key():
    choices = random.Random(1).choices
    sizes = {"hot": 400, None: 151, "small": 4, "single": 1}
    return {
        key: choices([None, None, *range(-9, 9)], k=size) for key, size in sizes.items()
    } | {"blank": [None] * 50}


@pytest.fixture(scope="module")
def rows(spark, values_by_key):
    records = [
        {"key": key, "at": position, "value": value}
        for key, values in values_by_key.items()
        for position, value in enumerate(values)
    ]
    random.Random(2).shuffle(records)
    return create_local_df(spark, records, "key string, at int, value int")


def running_aggregate(values, agg_func):
    for end in range(1, len(values) + 1):
        yield agg_func(
            (value for value in values[:end] if value is not None), default=None
        )


def test_small_groups_are_not_sliced(rows):
    assert OrderedGroups.measure(rows, ["key"], ["at"]).cuts is None


def test_window_functions_are_correct_across_slice_boundaries(
    rows, values_by_key, cut_small_groups
):
    groups = OrderedGroups.measure(rows, ["key"], ["at"])
    assert {key for key, _ in groups.cuts.collect()} == {"hot", None, "blank"}
    windowed_df = groups.scan(
        rows,
        before=lag("value"),
        after=lead("value"),
        number=row_number(),
        added=running_sum("value"),
        least=running_min("value"),
        most=running_max("value"),
    )
    expected = [
        (key, position, *results)
        for key, values in values_by_key.items()
        for position, results in enumerate(
            zip(
                values,
                [None, *values],
                [*values[1:], None],
                range(1, len(values) + 1),
                accumulate(value or 0 for value in values),
                running_aggregate(values, min),
                running_aggregate(values, max),
            )
        )
    ]
    assert_same_rows(collect_tuples(windowed_df), expected)


@pytest.mark.parametrize("last", [398, 399])
def test_medians_of_sliced_groups_are_exact(rows, cut_small_groups, last):
    squares_df = rows.filter(F.col("at") <= last).withColumn(
        "value", F.pow(F.col("at") - F.col("at") % 2, 2)
    )
    squares_by_key = defaultdict(list)
    for key, value in collect_tuples(squares_df, "key", "value"):
        squares_by_key[key].append(value)
    median_df = OrderedGroups.measure(squares_df, ["key"], ["at"]).with_median(
        squares_df, "value", "middle"
    )
    assert set(collect_tuples(median_df, "key", "middle", "group_rows")) == {
        (key, median(values), len(values)) for key, values in squares_by_key.items()
    }


@pytest.mark.parametrize("copies", [2, 300])
def test_deduplicates_before_shuffle_only_with_many_duplicates(
    spark, cut_small_groups, copies
):
    df = spark.range(600).select(
        F.lit("hot").alias("key"), F.greatest("id", F.lit(copies - 1)).alias("at"), "id"
    )
    groups = OrderedGroups.measure(df, ["key"], ["at"])
    assert groups.many_copies == (copies > 2)
    numbered_df = groups.scan(groups.without_copies(df, ["id"]), number=row_number())
    assert collect_tuples(numbered_df) == [
        ("hot", position, position, row_num)
        for row_num, position in enumerate(range(copies - 1, 600), 1)
    ]


def test_slice_count_scales_to_many_shuffle_partitions(spark):
    df = spark.range(60_000).withColumn("key", F.lit("hot"))
    with settings(
        spark, {MAX_UNSLICED_ROWS_KEY: "6", "spark.sql.shuffle.partitions": "2000"}
    ):
        groups = OrderedGroups.measure(df, ["key"], ["id"])
    assert 20_000 < groups.most_cuts < 16 * 2000
    assert (
        groups.scan(df, number=row_number()).filter("number = id + 1").count() == 60_000
    )


def test_skewed_group_is_distributed_across_tasks(spark):
    df = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 9973)
    )
    conf = {
        MAX_UNSLICED_ROWS_KEY: "1000",
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        numbered_df = OrderedGroups.measure(df, ["key"], ["id"]).scan(
            df, number=row_number()
        )
        by_partition = numbered_df.groupBy(F.spark_partition_id())
        partition_stats = by_partition.agg(
            F.count("*").alias("rows"), F.max("number").alias("last")
        ).collect()
    assert max(stats.last for stats in partition_stats) == 100_000
    assert max(stats.rows for stats in partition_stats) < 25_000
