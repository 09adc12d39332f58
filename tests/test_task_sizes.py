"""The number of rows sorted per task must not depend on the input split size."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallylake.operators.keyed import get_latest_per_key
from tests.helpers import settings, collect_tuples


class ReadingsReached(Exception):
    pass


def test_latest_per_key_bounds_task_size_with_large_splits_and_key_skew(spark):
    skewed_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "IF(id % 5 = 0, 0, id % 1000) AS key", "id AS version"
    )
    partition_id_udf = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    scaled_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(
        spark,
        scaled_conf | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        latest_rows = collect_tuples(
            get_latest_per_key(
                skewed_df,
                ["key"],
                ["version"],
                tasks=F.collect_list(partition_id_udf("version")),
            )
        )
    assert [row[:2] for row in latest_rows] == [
        (0, 39_995),
        *((key, 39_000 + key) for key in range(1000) if key % 5),
    ]
    partition_ids = [
        partition_id
        for *_, key_partition_ids in latest_rows
        for partition_id in key_partition_ids
    ]
    assert len(partition_ids) == 40_000
    assert max(map(partition_ids.count, set(partition_ids))) < 4000
