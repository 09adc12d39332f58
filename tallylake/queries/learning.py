"""Queries that train a model on historical data, evaluate it on the most recent period, and log the metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.times import DAY, month_start
from tallylake.models import demand, lead_time, segments, stockout
from tallylake.plans.bronze import land_records
from tallylake.queries.inputs import CLOSED_PERIODS, HISTORY_END, Inputs, create_lake
from tallylake.session import MAX_TENANTS, collect_at_most, materialize
from tallylake.sources.objects import FORECAST

log = logging.getLogger(__name__)


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand for the last closed month from earlier months and land the result as Forecast records."""
    period = CLOSED_PERIODS[-1]
    predictions = demand.forecast_demand(Inputs(spark, data_dir).readings(), period)
    records = demand.as_forecast_records(predictions, period)
    land_records(
        create_lake(predictions), month_start(period), FORECAST, "model", records
    )
    log.info(
        "Demand forecast for %s: %s",
        period,
        demand.forecast_errors(predictions).first(),
    )
    return predictions


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each in-stock position reports a stockout in the last week of the history."""
    predictions = stockout.stockout_risk(
        Inputs(spark, data_dir).readings(), HISTORY_END - stockout.HORIZON_DAYS * DAY
    )
    auc_by_tenant = collect_at_most(
        stockout.area_under_curve(predictions), MAX_TENANTS, "tenants"
    )
    log.info("Area under the ROC curve per tenant: %s", dict(auc_by_tenant))
    return predictions


def lead_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the actual lead time of each purchase order from the last closed month."""
    records = Inputs(spark, data_dir).table("purchase_order_records")
    predictions = materialize(
        lead_time.predict_lead_times(records, month_start(CLOSED_PERIODS[-1]))
    )
    log.info("Lead times: %s", lead_time.lead_time_errors(predictions).first())
    return predictions


def warehouse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each tenant's warehouses into three segments by stock health."""
    return segments.warehouse_segments(Inputs(spark, data_dir).coverage())
