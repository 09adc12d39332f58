"""Predict the probability that an in-stock position is reported out of stock within the next seven days."""

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from tallylake.functions.columns import total
from tallylake.functions.times import DAY, elapsed, timestamp_literal
from tallylake.models.linear import Feature, fit_per_tenant
from tallylake.operators.history import Series
from tallylake.operators.ordered import lag, running_sum, apply_window_functions
from tallylake.session import materialize
from tallylake.sources.objects import POSITION_KEY

HORIZON_DAYS = 7


def _weekly_examples(
    readings_df: DataFrame, cutoff: datetime, training_weeks: int
) -> DataFrame:
    """Build one example per in-stock position and ``week``, with prior history aggregates and a ``ran_out`` label.

    Week 0 begins at the cutoff and earlier weeks are negative. Readings are pre-aggregated by week, with all those
    before the training period in one bucket, so the window sees few rows per position regardless of reading count.
    """
    series = Series.of(readings_df, until=cutoff + HORIZON_DAYS * DAY)
    day = F.col("day")
    week = F.col("week")
    quantity = F.col("quantity")
    weekly_df = (
        series.scan(before=lag(F.struct(quantity, "extracted_at")))
        .withColumn("day", elapsed(timestamp_literal(cutoff), "extracted_at", DAY))
        .withColumn(
            "fell",
            (quantity <= F.col("before.quantity")) & (F.col("before.quantity") > 0),
        )
        .groupBy(
            *POSITION_KEY,
            F.greatest(F.floor(day / HORIZON_DAYS), F.lit(-training_weeks - 1)).alias(
                "week"
            ),
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_if(quantity <= 0).alias("empty"),
            total(F.when(quantity > 0, F.log(quantity))).alias("log_stock"),
            total(
                F.when(
                    F.col("fell"),
                    F.col("before.quantity") - F.greatest(quantity, F.lit(0)),
                )
            ).alias("used"),
            total(
                F.when(
                    F.col("fell"), elapsed("before.extracted_at", "extracted_at", DAY)
                )
            ).alias("days_of_use"),
            F.min(F.when(quantity > 0, quantity)).alias("lowest"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.max_by(quantity, "extracted_at").alias("last_quantity"),
        )
    )
    cumulative_window = Window.partitionBy(*POSITION_KEY).orderBy(week)
    history_df = weekly_df.select(
        *POSITION_KEY,
        week,
        "last_day",
        "last_quantity",
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("entries", "empty", "log_stock", "used", "days_of_use")
        ),
        *(
            F.min(name).over(cumulative_window).alias(name)
            for name in ("lowest", "first_day")
        ),
        F.lead(F.struct(week, "empty")).over(cumulative_window).alias("next"),
    )
    return (
        history_df.filter((week < 0) & (F.col("last_quantity") > 0))
        .withColumn("week", F.explode(F.sequence(week + 1, F.zeroifnull("next.week"))))
        .withColumn(
            "ran_out", F.col("next.week").eqNullSafe(week) & (F.col("next.empty") > 0)
        )
        .drop("next")
    )


def _features() -> dict[str, Feature]:
    as_of_day = F.col("week") * HORIZON_DAYS
    reading_count = F.col("entries")
    stockout_count = F.col("empty")
    days_since_reading = as_of_day - F.col("last_day")
    readings_per_day = reading_count / (as_of_day - F.col("first_day") + HORIZON_DAYS)
    daily_usage = (F.col("used") + 0.1) / (F.col("days_of_use") + 1)
    geomean_stock = F.exp(F.col("log_stock") / (reading_count - stockout_count))
    days_left = F.col("last_quantity") / daily_usage - days_since_reading
    had_stockout = (stockout_count > 0).cast("double")
    stockout_proximity = F.exp(-F.abs(days_left) / HORIZON_DAYS)
    return {
        "constant": Feature(F.lit(1), prior=0.0),
        "empty_share": Feature(
            F.log((stockout_count + 0.2) / (reading_count + 2)), prior=0.7
        ),
        "was_empty": Feature(had_stockout),
        "reports_this_week": Feature(
            F.log(1 - F.exp(-readings_per_day * HORIZON_DAYS)), prior=1.0
        ),
        "reporting_rate": Feature(F.log(readings_per_day * HORIZON_DAYS)),
        "missed_reports": Feature(
            F.least(days_since_reading * readings_per_day, F.lit(8)), prior=-0.1
        ),
        "usual_days_of_stock": Feature(
            F.log1p(F.least(geomean_stock / daily_usage, F.lit(365))), prior=-0.3
        ),
        "lowest_share": Feature(F.col("lowest") / geomean_stock),
        "due_soon": Feature(stockout_proximity, prior=1.0),
        "due_soon_if_was_empty": Feature(stockout_proximity * had_stockout),
        "usage_unknown": Feature((F.col("days_of_use") == 0).cast("double")),
    }


def stockout_risk(
    readings_df: DataFrame, cutoff: datetime, training_weeks: int = 10
) -> DataFrame:
    """Score every position in stock at the cutoff and include its ``ran_out`` label for the following week.

    A logistic regression is trained on the same features and label, computed as of the start of each training week.
    """
    examples_df = materialize(_weekly_examples(readings_df, cutoff, training_weeks))
    is_training = F.col("week") < 0
    models = fit_per_tenant(
        examples_df.filter(is_training),
        _features(),
        F.col("ran_out"),
        logistic=True,
        ridge=2.0,
    )
    return models.predict(examples_df.filter(~is_training), "risk_score").select(
        *POSITION_KEY, "last_quantity", "risk_score", "ran_out"
    )


def area_under_curve(scored_df: DataFrame) -> DataFrame:
    """Compute each tenant's exact ROC ``auc``, counting ties as half. It is null unless both classes are present."""
    ran_out = F.col("ran_out")
    counts_df = scored_df.groupBy("tenant_id", "risk_score").agg(
        F.count_if(ran_out).alias("hits"), F.count_if(~ran_out).alias("others")
    )
    cumulative_df = apply_window_functions(
        counts_df, ["tenant_id"], ["risk_score"], others_so_far=running_sum("others")
    )
    concordant_pairs = F.sum(
        F.col("hits") * (F.col("others_so_far") - F.col("others") / 2)
    )
    return cumulative_df.groupBy("tenant_id").agg(
        F.try_divide(
            concordant_pairs, F.sum("hits").cast("double") * F.sum("others")
        ).alias("auc")
    )
