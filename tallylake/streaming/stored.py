"""Streaming sink tables and helpers for running streaming jobs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallylake.operators.keyed import key_hash, skew_safe_join, get_latest_per_key
from tallylake.sources import storage
from tallylake.sources.tables import create_empty_df

# Bucket count for new tables; defaults to the shuffle partition count. Existing tables keep their bucket count.
BUCKETS_SETTING = "spark.tallylake.streamBuckets"

_METADATA_FIELDS = [
    StructField("_batch", LongType()),
    StructField("_present", BooleanType()),
]

# For each bucket, the names of the data directories that contain its rows.
Manifest = list[list[str]]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet table with one row per key. Upsert cost scales with the size of the micro-batch.

    Rows are hash-bucketed on ``bucketed_by``, a subset of the keys (all of them by default). Each batch writes
    only a delta, and compacts only the buckets that reach ``compact_every`` deltas. It commits by writing a
    manifest, so retries are idempotent: they overwrite the same directories. Reads return the row with the
    highest ``order`` for each key, which by default is the row from the latest batch.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    schema: StructType
    order: tuple[str, ...] = ("_batch",)
    bucketed_by: tuple[str, ...] = ()
    compact_every: int = 20

    def upsert(
        self, df: DataFrame, batch_id: int, instead_of: DataFrame | None = None
    ) -> DataFrame:
        """Upsert a batch and return its rows. Keys in ``instead_of`` that are missing from ``df`` are deleted."""
        manifest = self._manifest(before=batch_id)
        changes = df.withColumn("_present", F.lit(True))
        if instead_of is not None:
            changes = changes.join(
                instead_of.select(*self.keys), list(self.keys), "full"
            )
        delta_dir = f"{batch_id:012}-changes"
        compacted_dir = f"{batch_id:012}-whole"
        affected_buckets = self._write(changes, batch_id, delta_dir, len(manifest))
        for bucket in affected_buckets:
            manifest[bucket].append(delta_dir)
        delta_counts = {
            bucket: sum(dir_name.endswith("-changes") for dir_name in manifest[bucket])
            for bucket in affected_buckets
        }
        if buckets_to_compact := [
            bucket
            for bucket in affected_buckets
            if delta_counts[bucket] >= self.compact_every
        ]:
            compacted_df = self._current(manifest, buckets_to_compact).withColumn(
                "_present", F.lit(True)
            )
            non_empty_buckets = self._write(
                compacted_df, batch_id, compacted_dir, len(manifest)
            )
            for bucket in buckets_to_compact:
                manifest[bucket] = (
                    [compacted_dir] if bucket in non_empty_buckets else []
                )
        storage.write_json(self.spark, self._commit(batch_id), {"buckets": manifest})
        return self._current([[delta_dir]] * len(manifest), affected_buckets)

    def read(
        self, filter_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ID ``before``.

        If ``filter_df`` is given, semi-join on all of its columns, which must include ``bucketed_by``. Only the
        matching buckets are scanned.
        """
        manifest = self._manifest(before)
        buckets = range(len(manifest))
        if filter_df is not None and any(manifest):
            buckets = [
                bucket
                for (bucket,) in filter_df.select(self._bucket(len(manifest)))
                .distinct()
                .collect()
            ]
        return self._current(manifest, buckets, filter_df)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(key_hash(self.bucketed_by or self.keys), F.lit(num_buckets))

    def _commit(self, batch_id: int) -> str:
        return f"{self.path}/commits/{batch_id:012}.json"

    def _manifest(self, before: int | None) -> Manifest:
        if before is None:
            latest_commit_path = storage.find_last_path(
                self.spark, f"{self.path}/commits/[0-9]*.json"
            )
            before = (
                int(latest_commit_path.rpartition("/")[2].removesuffix(".json")) + 1
                if latest_commit_path
                else 0
            )
        for batch_id in reversed(range(before)):
            if commit := storage.read_json(self.spark, self._commit(batch_id)):
                return commit["buckets"]
        num_buckets = self.spark.conf.get(BUCKETS_SETTING, None) or self.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        return [[] for _ in range(int(num_buckets))]

    def _write(
        self, df: DataFrame, batch_id: int, dir_name: str, num_buckets: int
    ) -> set[int]:
        """Write ``df`` partitioned by bucket and return the IDs of the buckets written."""
        observation = Observation()
        bucketed_df = df.withColumns(
            {
                "_batch": F.lit(batch_id).cast("long"),
                "bucket": self._bucket(num_buckets),
            }
        )
        observed_df = self._gathered(bucketed_df, num_buckets).observe(
            observation, F.collect_set("bucket").alias("buckets")
        )
        observed_df.write.save(
            f"{self.path}/{dir_name}",
            "parquet",
            "overwrite",
            "bucket",
            partitionOverwriteMode="static",
        )
        return set(observation.get["buckets"])

    def _gathered(self, bucketed_df: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition by bucket to avoid every task writing a small file to every bucket.

        Spark ignores the rebalance hint when AQE is off, as in stateful micro-batches. In that case, buckets on the
        full key are balanced and get one task each; buckets on a partial key may be skewed and are not repartitioned.
        """
        if (
            self.bucketed_by
            or bucketed_df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower()
            == "true"
        ):
            return bucketed_df.hint("rebalance", "bucket")
        return bucketed_df.repartitionById(num_buckets, F.col("bucket").cast("int"))

    def _current(
        self,
        manifest: Manifest,
        buckets: Iterable[int],
        filter_df: DataFrame | None = None,
    ) -> DataFrame:
        paths = [
            f"{self.path}/{dir_name}/bucket={bucket}"
            for bucket in buckets
            for dir_name in manifest[bucket]
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(
            StructType([*self.schema, *_METADATA_FIELDS])
        ).parquet(*paths)
        if filter_df is not None:
            df = skew_safe_join(df, filter_df, filter_df.columns, "left_semi")
        if any(len(manifest[bucket]) > 1 for bucket in buckets):
            df = get_latest_per_key(df, self.keys, self.order)
        return df.filter("_present").select(*self.schema.names)


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table written by Spark's file sink with exactly-once semantics."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class StreamJob:
    """A stream writer that is ready to start from its checkpoint, paired with its sink table."""

    writer: DataStreamWriter
    table: UpsertTable | AppendTable

    @classmethod
    def appending(cls, df: DataFrame, folder: str) -> "StreamJob":
        """Create a job that appends a streaming DataFrame to ``<folder>/table``."""
        table = AppendTable(df.sparkSession, f"{folder}/table", df.schema)
        return cls(
            create_checkpointed_writer(df, folder)
            .format("parquet")
            .option("path", table.path),
            table,
        )

    @classmethod
    def upserting(
        cls, aggregates: DataFrame, keys: tuple[str, ...], folder: str
    ) -> "StreamJob":
        """Create a job that upserts streaming aggregates into ``<folder>/table``."""
        table = UpsertTable(
            aggregates.sparkSession, f"{folder}/table", keys, aggregates.schema
        )
        return cls(
            create_checkpointed_writer(aggregates, folder)
            .outputMode("update")
            .foreachBatch(table.upsert),
            table,
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the contents of the sink table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.table.read()

    def keep_running(self, interval: str = "1 minute") -> StreamingQuery:
        return self.writer.trigger(processingTime=interval).start()


def create_checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
