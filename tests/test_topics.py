"""Tests for the options passed to Spark's Kafka connector. The address and record are fake; no broker is contacted."""

from pyspark.sql import DataFrameReader
from pyspark.sql.types import StructType

from tallylake.sources.tables import create_local_df
from tallylake.sources.topics import ENVELOPE_SCHEMA, KafkaTopics
from tests.helpers import collect_tuples


def test_reads_full_offset_range_into_envelope_schema(spark, monkeypatch):
    record = {
        "key": b"k",
        "value": b"v",
        "topic": "acme.erp.inventory",
        "partition": 1,
        "offset": 7,
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, other int"
    captured_options = {}

    def fake_load(reader, **options):
        captured_options.update(options)
        return create_local_df(spark, [record], kafka_schema)

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    messages_df = KafkaTopics(spark, "broker.invalid:9092").read(
        ["acme.erp.inventory", "acme.wms.inventory"]
    )
    assert captured_options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "acme.erp.inventory,acme.wms.inventory",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }
    assert messages_df.schema == StructType.fromDDL(ENVELOPE_SCHEMA)
    assert collect_tuples(messages_df) == [
        ("acme.erp.inventory", 1, 7, None, b"k", b"v")
    ]
