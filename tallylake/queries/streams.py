"""Streaming queries. Each processes all available messages from empty state and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.bronze import BRONZE_SCHEMA
from tallylake.queries.inputs import Inputs, create_lake
from tallylake.session import new_scratch_path
from tallylake.streaming import ingest, stock


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).topics().stream()


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every inventory message into Bronze exactly once and return the table."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(inputs.senders())
    return lake.gather(
        lambda tenant: ingest.landing_stream(tenant, inputs.topics()).catch_up(),
        BRONZE_SCHEMA,
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by topic and payload."""
    deduplicated_df = ingest.deduplicate_payloads(
        _read_message_stream(spark, data_dir), new_scratch_path(spark, "payloads")
    ).catch_up()
    return deduplicated_df.select(
        "topic", "payload_sha256", "payload_bytes", "msg_partition", "msg_offset"
    )


def stream_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory feed counts per country and six-hour window of extraction time."""
    return ingest.feed_windows(
        _read_message_stream(spark, data_dir), new_scratch_path(spark, "windows")
    ).catch_up()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each position."""
    return stock.latest_positions(
        _read_message_stream(spark, data_dir), new_scratch_path(spark, "positions")
    ).catch_up()


def stream_regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional summary of the current positions."""
    return stock.live_regional_summary(
        _read_message_stream(spark, data_dir), new_scratch_path(spark, "summary")
    ).catch_up()


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each transition of a position from in stock to out of stock."""
    return stock.live_stockout_alerts(
        _read_message_stream(spark, data_dir), new_scratch_path(spark, "stockouts")
    ).catch_up()


def stream_coverage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose quantity covers at most a week of forecast demand, as of the last refresh."""
    coverage_df = Inputs(spark, data_dir).coverage()
    return stock.coverage_alerts(
        _read_message_stream(spark, data_dir),
        coverage_df,
        new_scratch_path(spark, "alerts"),
    ).catch_up()
