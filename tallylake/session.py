"""Spark session setup, shared scratch storage and concurrent job execution."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12
# Bounds the size of per-tenant data that is held in memory or broadcast.
MAX_TENANTS = 10_000

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tenant jobs share generated code, but overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams accept arbitrarily late data, so their state is unbounded. Keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tallylake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        # Streams keep a state store per partition, and Spark's default of 200 overwhelms one machine.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors.

    ``spark.checkpoint.dir`` is optional only in local mode: on a cluster, one node's temporary
    directory would be inaccessible to the others and would be lost with that node.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallylake-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/tallylake-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, filed_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate sizes and
    column pruning downstream. The output is partitioned by ``filed_by``, which enables partition pruning.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=list(filed_by) or None)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if filed_by else materialized_df


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the result of :func:`materialize`, followed by the ``aggregates`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            *(agg.alias(str(index)) for index, agg in enumerate(aggregates)),
        )
    )
    metrics = observation.get
    return materialized_df, *(metrics[str(index)] for index in range(len(aggregates)))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise rather than truncate if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def portable(task: Item) -> Item:
    """Pickle the decorated function's module by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[task.__module__])
    return task


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for every item in a thread pool, submitting the Spark jobs concurrently.

    Every job runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
