"""Streaming jobs that maintain stock metrics and alerts.

Each job applies the batch operators to the keys affected by a micro-batch, so its output matches the batch result
regardless of batch boundaries, arrival order or restarts. Its checkpoint and tables are stored under ``folder``.
"""

from pyspark.sql import DataFrame, functions as F

from tallylake.functions.coverage import DEFAULT_THRESHOLDS, Thresholds
from tallylake.operators.health import inventory_health, regional_summary, with_coverage
from tallylake.operators.history import (
    Series,
    entries_since,
    stockout_alerts,
    timed_readings,
)
from tallylake.operators.keyed import skew_safe_join, get_latest_per_key
from tallylake.operators.landing import READING_ORDER, build_bronze_readings
from tallylake.operators.ordered import OrderedGroups
from tallylake.operators.positions import (
    MESSAGE_ORDER,
    LOCATION_AND_ALL_QUANTITY_COLUMNS,
    QUANTITY_COLUMNS,
    get_current_positions,
)
from tallylake.session import materialize
from tallylake.sources.objects import MARKET_KEY, POSITION_KEY
from tallylake.sources.tables import create_empty_df
from tallylake.streaming.stored import (
    StreamJob,
    UpsertTable,
    create_checkpointed_writer,
)

_PRODUCT_KEY = ("tenant_id", "product_sku")


def _parse_readings(messages: DataFrame) -> DataFrame:
    return build_bronze_readings(messages, landed_at=F.col("msg_time"))


def latest_positions(messages: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest message per position. State holds one row per position, with no cutoff for late data."""
    columns = [*QUANTITY_COLUMNS, "last_counted", "_region", "_country"]
    positions = get_current_positions(_parse_readings(messages), columns).select(
        *POSITION_KEY, *columns, *MESSAGE_ORDER
    )
    return StreamJob.upserting(positions, POSITION_KEY, folder)


def live_regional_summary(
    messages: DataFrame, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> StreamJob:
    """Maintain the regional summary of the latest positions.

    A position can change country but never product, so re-aggregating the affected products
    also removes the position from its previous group.
    """
    spark = messages.sparkSession
    updates = get_current_positions(
        _parse_readings(messages), LOCATION_AND_ALL_QUANTITY_COLUMNS
    ).select(*POSITION_KEY, *LOCATION_AND_ALL_QUANTITY_COLUMNS)
    positions_table = UpsertTable(
        spark,
        f"{folder}/positions",
        POSITION_KEY,
        updates.schema,
        bucketed_by=_PRODUCT_KEY,
    )

    def build_summary(positions: DataFrame) -> DataFrame:
        return regional_summary(inventory_health(positions, thresholds), thresholds)

    schema = build_summary(create_empty_df(spark, updates.schema)).schema
    summary_table = UpsertTable(
        spark, f"{folder}/table", MARKET_KEY, schema, bucketed_by=_PRODUCT_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_products = (
            positions_table.upsert(batch_df, batch_id).select(*_PRODUCT_KEY).distinct()
        )
        current_positions = positions_table.read(affected_products, before=batch_id + 1)
        summary_table.upsert(
            build_summary(current_positions),
            batch_id,
            instead_of=summary_table.read(affected_products, before=batch_id),
        )

    return StreamJob(
        create_checkpointed_writer(updates, folder)
        .outputMode("update")
        .foreachBatch(process_batch),
        summary_table,
    )


def live_stockout_alerts(messages: DataFrame, folder: str) -> StreamJob:
    """Maintain one alert per position and stockout event. Late messages can insert, update or delete alerts.

    The time series are kept in a table rather than the state store. Each micro-batch recomputes a position
    only from its earliest new entry onward, to avoid re-sorting the older part of a long series.
    """
    spark = messages.sparkSession
    entry_key = (*POSITION_KEY, "extracted_at")
    readings = timed_readings(_parse_readings(messages))
    entries_table = UpsertTable(
        spark,
        f"{folder}/entries",
        entry_key,
        readings.schema,
        READING_ORDER[1:],
        bucketed_by=POSITION_KEY,
    )
    empty_series = Series(
        create_empty_df(spark, readings.schema),
        OrderedGroups(POSITION_KEY, ("extracted_at",)),
    )
    schema = stockout_alerts(empty_series).schema
    alerts_table = UpsertTable(
        spark,
        f"{folder}/table",
        (*POSITION_KEY, "ran_out_at"),
        schema,
        bucketed_by=POSITION_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        since = F.col("since")
        new_entries = entries_table.upsert(
            get_latest_per_key(batch_df, entry_key, entries_table.order), batch_id
        )
        affected_positions = new_entries.groupBy(*POSITION_KEY).agg(
            F.min("extracted_at").alias("since")
        )
        history = skew_safe_join(
            entries_table.read(
                affected_positions.select(*POSITION_KEY), before=batch_id + 1
            ),
            affected_positions,
            POSITION_KEY,
        )
        existing_alerts = skew_safe_join(
            alerts_table.read(
                affected_positions.select(*POSITION_KEY), before=batch_id
            ),
            affected_positions,
            POSITION_KEY,
        )
        recent_entries = (
            entries_since(history, since).select(*entry_key, "quantity").persist()
        )
        try:
            series = Series(
                recent_entries,
                OrderedGroups.measure(recent_entries, POSITION_KEY, ["extracted_at"]),
            )
            alerts_table.upsert(
                stockout_alerts(series),
                batch_id,
                instead_of=existing_alerts.filter(F.col("ran_out_at") >= since),
            )
        finally:
            recent_entries.unpersist()

    return StreamJob(
        create_checkpointed_writer(readings, folder).foreachBatch(process_batch),
        alerts_table,
    )


def coverage_alerts(
    messages: DataFrame,
    coverage: DataFrame,
    folder: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamJob:
    """Alert on each message whose quantity is critically low for its position's forecast demand in ``coverage``."""
    forecast = coverage.filter(
        (F.col("demand_source") == "forecast") & (F.col("demand_units") > 0)
    )
    demand = materialize(
        forecast.select(*POSITION_KEY, "demand_units", "demand_days", "daily_demand")
    )
    readings = _parse_readings(messages).select(
        "tenant_id", "matnr", "lgort", "_partition", "_offset", "labst"
    )
    readings = readings.toDF(*POSITION_KEY, "msg_partition", "msg_offset", "quantity")
    readings_with_coverage = with_coverage(
        skew_safe_join(readings, demand, POSITION_KEY, "inner"),
        F.col("demand_units"),
        F.col("demand_days"),
        thresholds,
    )
    alerts = readings_with_coverage.filter("risk_flag").select(
        "tenant_id",
        "msg_partition",
        "msg_offset",
        "product_sku",
        "warehouse_code",
        "quantity",
        "daily_demand",
        "coverage_days",
        "stock_status",
    )
    return StreamJob.appending(alerts, folder)
