"""Streaming results must match batch results regardless of batching, arrival order, restarts and retries."""

import hashlib
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from tallylake.functions.times import timestamp_literal
from tallylake.queries import streams
from tallylake.queries.inputs import LATEST_LANDING
from tallylake.session import new_scratch_path
from tallylake.sources import storage
from tallylake.sources.tables import create_local_df
from tallylake.sources.topics import ArchivedTopics
from tallylake.streaming import ingest, stock
from tallylake.streaming.stored import BUCKETS_SETTING, UpsertTable
from tests.helpers import (
    connect_duckdb,
    message,
    settings,
    stock_message,
    table,
    collect_tuples,
    write_rows,
)


@pytest.fixture(autouse=True)
def little_state(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def deliveries():
    """Return three message batches with corrections, late arrivals and country changes for a few stock positions."""
    choice = random.Random(11).choice
    event_times = [f"2026-06-01T{hour:02}:00:00" for hour in range(0, 24, 2)] + [
        "2026-05-01",
        "n/a",
    ]

    def make_random_message():
        return stock_message(
            choice("ABCDEF"),
            choice(["W1", "W2"]),
            choice([None, -1, 0, 0, 3, 50, 900]),
            choice(event_times),
            choice(["acme", "acme2"]),
            EINME=choice([None, 2]),
            _country=choice(["arden", "ARDEN", "belmar", None]),
        )

    return [
        [
            *(make_random_message() for _ in range(90)),
            message(None),
            message("{"),
            message("{", "acme.iot.door"),
        ]
        for _ in range(3)
    ]


def run_with_restarts(spark, input_dir, batches, run_stream):
    """Restart the stream for each batch, then once more with no new data, and return the final result."""
    for batch_index, batch in enumerate(batches):
        write_rows(input_dir / f"{batch_index}.parquet", "topic_messages", batch)
        run_stream(ArchivedTopics(spark, str(input_dir)))
    return run_stream(ArchivedTopics(spark, str(input_dir)))


def test_late_message_retracts_alert(spark, tmp_path):
    batches = [
        [
            stock_message(quantity=5, at="2026-06-01"),
            stock_message(quantity=0, at="2026-06-03"),
        ],
        [stock_message(quantity=-1, at="2026-06-02")],
    ]
    alerts_per_run = []

    def run_stream(topics):
        alerts_df = stock.live_stockout_alerts(
            topics.stream(), str(tmp_path / "job")
        ).catch_up()
        alerts_per_run.append(
            [
                (ts.day, quantity)
                for ts, quantity in collect_tuples(alerts_df, "ran_out_at", "quantity")
            ]
        )

    run_with_restarts(spark, tmp_path / "inbox", batches, run_stream)
    assert alerts_per_run == [[(3, 0)], [(2, -1)], [(2, -1)]]


def test_deduplicates_payloads_across_restarts(spark, tmp_path, deliveries):
    def run_stream(topics):
        return ingest.deduplicate_payloads(
            topics.stream(), str(tmp_path / "job")
        ).catch_up()

    actual = collect_tuples(
        run_with_restarts(spark, tmp_path / "inbox", deliveries, run_stream),
        "topic",
        "msg_value",
        "payload_sha256",
    )
    distinct_messages = {
        (msg["topic"], msg["msg_value"])
        for batch in deliveries
        for msg in batch
        if msg["msg_value"]
    }
    assert actual == sorted(
        (topic, payload, hashlib.sha256(payload).hexdigest())
        for topic, payload in distinct_messages
    )


def with_batch_landing_time(df):
    assert df.filter("_landed_at IS NULL").isEmpty()
    return df.withColumn("_landed_at", timestamp_literal(LATEST_LANDING))


def test_compaction_preserves_rows_and_reduces_files_read(spark, tmp_path):
    schema = "key string, value int"
    upsert_table = UpsertTable(
        spark, str(tmp_path), ("key",), StructType.fromDDL(schema), compact_every=2
    )

    def rows(**values):
        return create_local_df(
            spark,
            [{"key": key, "value": value} for key, value in values.items()],
            schema,
        )

    with settings(spark, {BUCKETS_SETTING: "1"}):
        upsert_table.upsert(rows(a=1, b=1, c=1), 0)
    upsert_table.upsert(rows(a=2), 1, instead_of=rows(a=1, b=1))
    upsert_table.upsert(rows(d=3), 2)
    assert collect_tuples(upsert_table.read()) == [("a", 2), ("c", 1), ("d", 3)]
    assert collect_tuples(upsert_table.read(before=1)) == [("a", 1), ("b", 1), ("c", 1)]
    assert {
        file.split("/")[-3].lstrip("0") for file in upsert_table.read().inputFiles()
    } == {"1-whole", "2-changes"}


def test_batch_reads_and_compacts_only_affected_bucket_without_success_markers(
    spark, tmp_path
):
    df = spark.range(200).selectExpr("id % 50 AS product", "id AS site", "1 AS value")
    keys = ("product", "site")
    upsert_table = UpsertTable(
        spark, str(tmp_path), keys, df.schema, bucketed_by=keys[:1], compact_every=2
    )
    with settings(
        spark,
        {
            BUCKETS_SETTING: "8",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        },
    ):
        upsert_table.upsert(df, 0)
        updated_keys_df = upsert_table.upsert(
            df.filter("site = 7").replace(1, 2, "value"), 1
        ).select("product")
    assert (
        not list(tmp_path.rglob("_SUCCESS"))
        and len(list(tmp_path.glob("*-whole/bucket=*"))) == 1
    )
    assert (
        len(upsert_table.read().inputFiles()) == 8
        and upsert_table.read().count() == 200
    )
    product_df = upsert_table.read(updated_keys_df)
    assert len(set(product_df.inputFiles()) - set(updated_keys_df.inputFiles())) == 1
    assert collect_tuples(product_df, "site", "value") == [
        (7, 2),
        (57, 1),
        (107, 1),
        (157, 1),
    ]


def test_latest_positions_writes_one_file_per_bucket(spark, tmp_path):
    messages = [
        stock_message(f"P{i:02}", quantity=quantity)
        for quantity in (1, 2, None)
        for i in range(60)
    ]
    # Synthetic incomplete and malformed messages.
    bad_messages = [
        stock_message(None),
        stock_message("", at=None),
        message(None),
        message(""),
        message("{"),
    ]
    write_rows(
        tmp_path / "in" / "0.parquet",
        "topic_messages",
        [*messages, *messages, *bad_messages],
    )
    with settings(spark, {BUCKETS_SETTING: "3"}):
        job = stock.latest_positions(
            ArchivedTopics(spark, str(tmp_path / "in")).stream(), str(tmp_path / "live")
        )
        expected = [("", 10), *((f"P{i:02}", 2) for i in range(60))]
        assert collect_tuples(job.catch_up(), "product_sku", "quantity") == expected
        write_rows(tmp_path / "in" / "1.parquet", "topic_messages", [message(None)])
        positions_df = job.catch_up()
    assert collect_tuples(positions_df, "product_sku", "quantity") == expected
    assert len(positions_df.inputFiles()) == 3


def test_batches_leave_no_scratch_tables(spark, tmp_path, deliveries):
    def run_stream(topics):
        return stock.live_stockout_alerts(
            topics.stream(), str(tmp_path / "job")
        ).catch_up()

    scratch_glob = new_scratch_path(spark, "any").rpartition("/")[0] + "/*"
    paths_before = list(storage.glob_paths(spark, scratch_glob))
    run_with_restarts(spark, tmp_path / "inbox", deliveries[:1], run_stream)
    assert list(storage.glob_paths(spark, scratch_glob)) == paths_before


def test_stream_deduplicate_query(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute(
        "SELECT topic, sha256(msg_value), octet_length(msg_value), msg_partition, msg_offset "
        "FROM topic_messages WHERE msg_value IS NOT NULL"
    )
    source_rows = set(cursor.fetchall())
    deduplicated_rows = collect_tuples(streams.stream_deduplicate(spark, data_dir))
    assert set(deduplicated_rows) < source_rows
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in source_rows}
    )
