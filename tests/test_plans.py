"""Test the physical plan properties needed to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tallylake.operators.keyed import skew_safe_join, top_n_per_group
from tallylake.operators.landing import build_bronze_readings
from tallylake.queries.catalog import QUERIES
from tallylake.queries.inputs import Inputs
from tallylake.session import CHECKPOINT_DIR_SETTING, collect_at_most, new_scratch_path
from tests.helpers import settings


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(
    spark, final_plan
):
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(
            skew_safe_join(df, df.groupBy("key").count(), ["key"])
        )


def test_top_n_applies_limit_before_shuffle(spark, final_plan):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .*Partial",
        final_plan(top_n_per_group(df, ["key"], ["id"], 10)),
    )


@pytest.mark.parametrize("name", ["projected_stockout"])
def test_readings_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, data_dir, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, data_dir))
    (columns,) = re.findall(r"FileScan parquet \[([^\]]*matnr[^\]]*)\]", plan)
    assert "dlinl" not in columns and "_batch_id" not in columns
    assert "partial_max" in plan
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_stock_movements_uses_single_shuffle(spark, data_dir, final_plan):
    assert (
        final_plan(QUERIES["stock_movements"](spark, data_dir)).count("Exchange") == 1
    )


def test_payload_is_parsed_once(spark, data_dir, final_plan):
    plan = final_plan(
        build_bronze_readings(
            Inputs(spark, data_dir).topics().read(), F.col("msg_time")
        )
    )
    assert plan.count("from_json") == 1


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 2 numbers"):
        collect_at_most(spark.range(3), 2, "numbers")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "a")
    second_path = new_scratch_path(spark, "a")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
