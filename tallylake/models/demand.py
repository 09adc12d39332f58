"""Monthly demand forecasting per product and country, based on usage derived from stock readings."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallylake.functions.columns import total
from tallylake.functions.times import DAY, elapsed, month_start, utc_date
from tallylake.models.linear import Feature, fit_per_tenant
from tallylake.operators.health import DAYS_PER_MONTH
from tallylake.operators.history import Series, stock_movements
from tallylake.operators.ordered import lag
from tallylake.session import materialize
from tallylake.sources.objects import MARKET_KEY

MODEL_VERSION = "log-ridge-2"


def _monthly_examples(movements: DataFrame, period: str) -> DataFrame:
    """Build point-in-time features and ``actual`` usage per market and ``month`` after its first, through ``period``.

    The windows operate on one row per month in which a market reported.
    """
    extracted_at = F.col("extracted_at")
    used = F.col("used")
    interval_days = F.col("days_since_previous")
    aggregates = {
        "used_so_far": total(used),
        "entries": F.count("*"),
        "positions": F.count_if(interval_days.isNull()),
        "follow_ups": F.count_if("stayed"),
        "days_observed": total(interval_days),
        "days_falling": total(F.when(used > 0, interval_days)),
        "log_pace_days": total(
            F.when(used > 0, F.log(F.try_divide(used, interval_days)) * interval_days)
        ),
        "log_stock": total(F.log1p(F.greatest("quantity", F.lit(0)))),
    }
    monthly = movements.groupBy(
        *MARKET_KEY, F.trunc(utc_date(extracted_at), "month").alias("reported")
    ).agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        F.min(extracted_at).alias("first"),
        F.max(extracted_at).alias("last"),
    )
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("reported")
    month = F.col("month")
    cumulative = monthly.select(
        *MARKET_KEY,
        "last",
        F.add_months("reported", 1).alias("next_month"),
        F.col("used_so_far").alias("used_then"),
        F.min("first").over(market_window).alias("first"),
        F.lead(F.struct("reported", "used_so_far")).over(market_window).alias("later"),
        *(F.sum(name).over(market_window).alias(name) for name in aggregates),
    ).filter(F.col("next_month") <= month_start(period).date())
    end_month = F.coalesce("later.reported", F.lit(month_start(period).date()))
    month_start_ts = F.timestamp_seconds(F.unix_date(month) * DAY.total_seconds())
    months = F.sequence("next_month", end_month, F.expr("INTERVAL 1 MONTH"))
    return cumulative.withColumn("month", F.explode(months)).withColumns(
        {
            "actual": F.when(
                month == F.col("later.reported"), F.col("later.used_so_far")
            ).otherwise(0),
            "last_month": F.when(
                month == F.col("next_month"), F.col("used_then")
            ).otherwise(0),
            "log_stock": F.col("log_stock") / F.col("entries"),
            "age_days": elapsed("first", month_start_ts, DAY),
            "silent_days": elapsed("last", month_start_ts, DAY),
        }
    )


def _features() -> dict[str, Feature]:
    inactive_days, follow_ups, usage_days, log_stock = map(
        F.col, ("silent_days", "follow_ups", "days_falling", "log_stock")
    )
    entries_per_month = (
        F.col("entries") * DAYS_PER_MONTH / (F.col("age_days") - inactive_days + 10)
    )
    # Estimate monthly usage from the geometric mean rate, which is robust to a single mistyped quantity.
    daily_usage = (
        F.exp(F.zeroifnull(F.try_divide("log_pace_days", usage_days)))
        * usage_days
        / F.greatest("days_observed", F.lit(1))
    )
    log_run_rate = F.log1p(
        daily_usage * DAYS_PER_MONTH * F.greatest("positions", F.lit(1))
    )
    # Downweight spurious markets: one that exists only due to a mistagged location has no consecutive entries.
    validity = follow_ups / (follow_ups + 0.3)
    # Near 1 while the reporting gap is consistent with the market's usual frequency, near 0 once it stops reporting.
    activity = validity / (
        1
        + F.exp(
            F.least(inactive_days / DAYS_PER_MONTH * entries_per_month, F.lit(50)) - 4.5
        )
    )
    just_opened = ((follow_ups == 0) & (F.col("positions") > 0)).cast("double") * F.exp(
        -inactive_days / 20
    )
    return {
        "constant": Feature(F.lit(1)),
        "active": Feature(activity),
        "last_month": Feature(activity * F.log1p("last_month"), prior=0.2),
        "monthly_mean": Feature(
            activity
            * F.log1p(F.col("used_so_far") * DAYS_PER_MONTH / (F.col("age_days") + 3)),
            0.3,
        ),
        "steady": Feature(activity * log_run_rate, prior=0.5),
        "steady_even_if_silent": Feature(validity * log_run_rate),
        "steady_if_seldom_reported": Feature(
            activity * log_run_rate * F.exp(-entries_per_month / 2), prior=-0.3
        ),
        "steady_after_idle_month": Feature(
            activity * log_run_rate * (F.col("last_month") == 0).cast("double")
        ),
        "reporting_rate": Feature(activity * F.log1p(entries_per_month)),
        "stock": Feature(activity * log_stock),
        "stock_if_never_fell": Feature(
            activity * log_stock * (usage_days == 0).cast("double"), prior=0.5
        ),
        "stock_if_just_opened": Feature(just_opened * log_stock, prior=0.3),
    }


def forecast_demand(readings: DataFrame, period: str) -> DataFrame:
    """Predict each market's usage in ``period``, alongside the previous-month baseline and the actual usage.

    The model regresses log monthly usage on features as of the start of each month. It is trained on all
    months before ``period``, so no data from that period or later can leak into it.
    """
    location = F.struct("_region", "_country")
    series = Series.of(readings, ["_region", "_country"], until=month_start(period, 1))
    lag_columns = {"previous_at": lag("extracted_at"), "previous_place": lag(location)}
    movements = stock_movements(series, **lag_columns).withColumns(
        {
            "days_since_previous": elapsed("previous_at", "extracted_at", DAY),
            "stayed": F.col("previous_place") == location,
        }
    )
    examples = materialize(_monthly_examples(movements, period))
    is_training = F.col("month") < month_start(period).date()
    models = fit_per_tenant(
        examples.filter(is_training), _features(), F.log1p("actual"), ridge=20.0
    )
    predicted = F.greatest(F.round(F.expm1("log_demand")), F.lit(0))
    return models.predict(examples.filter(~is_training), "log_demand").select(
        "tenant_id",
        "product_sku",
        "_region",
        "_country",
        predicted.cast("long").alias("predicted_demand"),
        F.col("last_month").alias("baseline_demand"),
        F.col("actual").alias("actual_demand"),
    )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute the root mean squared logarithmic error (RMSLE) of the model and of the previous-month baseline.

    ``too_large_to_record`` counts the predictions that overflow the integer column in :func:`as_forecast_records`.
    """

    def rmsle(forecast_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.log1p(forecast_col) - F.log1p("actual_demand"), 2)))

    return predictions.agg(
        rmsle("predicted_demand").alias("model_error"),
        rmsle("baseline_demand").alias("baseline_error"),
        F.count_if(F.col("predicted_demand").try_cast("int").isNull()).alias(
            "too_large_to_record"
        ),
    )


def as_forecast_records(predictions: DataFrame, period: str) -> DataFrame:
    """Convert predictions to Forecast log records, timestamped one second before the forecast month starts.

    The Forecast schema stores demand as a 32-bit integer. Predictions that overflow become null, never a smaller value.
    """
    return predictions.select(
        F.xxhash64(*MARKET_KEY, F.lit(period), F.lit(MODEL_VERSION)).alias("record_id"),
        "tenant_id",
        "product_sku",
        F.col("_region").alias("region"),
        F.col("_country").alias("country"),
        F.lit(period).alias("forecast_period"),
        F.col("predicted_demand").try_cast("int"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(MODEL_VERSION).alias("model_version"),
        F.lit(f"{month_start(period) - DAY:%Y-%m-%d}T23:59:59").alias("_extracted_at"),
    )
