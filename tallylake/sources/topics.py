"""Message topics backed by a Kafka broker or a Parquet archive.

Both use the same envelope schema: ``topic``, ``msg_partition``, ``msg_offset``, ``msg_time``,
``msg_key`` and ``msg_value``. Topics are named ``<tenant>.<source>.<object in lower case>``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallylake.functions.times import timestamp_literal
from tallylake.sources import storage
from tallylake.sources.tables import SCHEMAS

ENVELOPE_SCHEMA = SCHEMAS["topic_messages"]

# Spark Kafka connector column -> envelope column.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "key": "msg_key",
    "value": "msg_value",
}


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka broker. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read all retained messages from the given topics (all topics by default)."""
        return self._envelope(
            self.spark.read.format("kafka").load(
                **self._options(topics), endingOffsets="latest"
            )
        )

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        return self._envelope(
            self.spark.readStream.format("kafka").load(**self._options(topics))
        )

    def publish(self, messages: DataFrame) -> None:
        """Write the ``topic``, ``msg_key`` and ``msg_value`` of each row to Kafka."""
        records = messages.select(
            "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def _options(self, topics: Sequence[str] | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": r"[^.]+\.[^.]+\..+"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            **subscription,
        }

    @staticmethod
    def _envelope(records: DataFrame) -> DataFrame:
        return records.select(*_KAFKA_COLUMNS).withColumnsRenamed(_KAFKA_COLUMNS)


@dataclass(frozen=True)
class ArchivedTopics:
    """Topics archived in a Parquet file or directory. Streaming reads pick up each new file in the directory.

    ``sent_before`` gives a point-in-time view of the topics, and ``retained_since`` filters out expired
    messages. Partition large archives by topic, as :meth:`publish` does, so that reading one topic
    prunes the other partitions.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    sent_before: datetime | None = None
    retained_since: datetime | None = None

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read all messages from the given topics (all topics by default)."""
        return self._only(
            self.spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path), topics
        )

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(ENVELOPE_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source expects a directory or glob, so pass a single file as a glob matching only that file.
        path = (
            self.path
            if storage.is_folder(self.spark, self.path)
            else f"{self.path[:-1]}[{self.path[-1]}]"
        )
        return self._only(reader.parquet(path), topics)

    def publish(self, messages: DataFrame) -> None:
        """Append ``msg_key`` and ``msg_value`` as UTF-8 bytes, partitioned by ``topic``."""
        records = messages.select(
            "topic", F.col("msg_key").cast("binary"), F.col("msg_value").cast("binary")
        )
        records.write.mode("append").partitionBy("topic").parquet(self.path)

    def _only(self, messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
        if self.sent_before:
            messages = messages.filter(
                F.col("msg_time") < timestamp_literal(self.sent_before)
            )
        if self.retained_since:
            messages = messages.filter(
                F.col("msg_time") >= timestamp_literal(self.retained_since)
            )
        return (
            messages
            if topics is None
            else messages.filter(F.col("topic").isin(list(topics)))
        )


Topics = KafkaTopics | ArchivedTopics
