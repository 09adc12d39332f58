"""Prediction of actual purchase order lead times from supplier-quoted lead times."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.times import DAY, elapsed, timestamp_literal
from tallylake.operators.conform import (
    VERSION_ORDER,
    first_receipt_time,
    get_valid_versions,
)
from tallylake.operators.keyed import skew_safe_join
from tallylake.session import materialize
from tallylake.sources.objects import PURCHASE_ORDER

# Weight of the tenant median in a supplier's estimate, as a pseudo-count of orders.
_PRIOR_ORDERS = 1.5
# The median aggregate stores a count per distinct value. Rounding the logs keeps cardinality low at any order volume.
_LOG_DECIMALS = 3


def _get_original_orders(records: DataFrame) -> DataFrame:
    """Return each order's supplier, ``ordered_at`` and ``quoted_days`` from its first version, plus its receipt time."""
    versions = get_valid_versions(records, PURCHASE_ORDER).filter(
        F.col("extracted_at").isNotNull()
    )
    orders = versions.groupBy("tenant_id", "po_number").agg(
        F.min(F.struct(*VERSION_ORDER, "supplier_id", "expected_delivery")).alias(
            "first"
        ),
        first_receipt_time().alias("received_at"),
    )
    ordered_at = F.col("first.extracted_at")
    return orders.select(
        "tenant_id",
        "po_number",
        "first.supplier_id",
        "received_at",
        ordered_at.alias("ordered_at"),
        elapsed(ordered_at, "first.expected_delivery", DAY).alias("quoted_days"),
        elapsed(ordered_at, "received_at", DAY).alias("actual_days"),
    )


def predict_lead_times(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the lead time in days for orders placed at or after ``cutoff``.

    Each supplier tends to have its own ratio of actual to quoted lead time. It is estimated as the median over orders
    received before the cutoff, which is robust to mistyped dates, and shrunk towards the tenant median for suppliers
    with few orders. Orders without a usable quote fall back to the supplier's median lead time, estimated the same way.
    """
    orders = materialize(_get_original_orders(records))
    quoted = F.col("quoted_days")
    actual = F.col("actual_days")
    log_targets = {
        "ratio": F.when(quoted > 0, F.log(actual / quoted)),
        "days": F.log(actual),
    }
    medians = {
        name: F.median(F.round(expr, _LOG_DECIMALS))
        for name, expr in log_targets.items()
    }
    received_orders = orders.filter(
        (F.col("received_at") < timestamp_literal(cutoff)) & (actual > 0)
    )
    tenant_stats = received_orders.groupBy("tenant_id").agg(
        *(expr.alias(f"usual_{name}") for name, expr in medians.items())
    )
    supplier_stats = received_orders.groupBy("tenant_id", "supplier_id").agg(
        *(expr.alias(f"own_{name}") for name, expr in medians.items()),
        *(F.count(expr).alias(f"counted_{name}") for name, expr in log_targets.items()),
    )

    def estimate_with_shrinkage(name: str) -> Column:
        tenant_median, supplier_median, order_count = (
            F.zeroifnull(f"{prefix}_{name}") for prefix in ("usual", "own", "counted")
        )
        return F.exp(
            (supplier_median * order_count + tenant_median * _PRIOR_ORDERS)
            / (order_count + _PRIOR_ORDERS)
        )

    predicted = F.when(quoted > 0, quoted * estimate_with_shrinkage("ratio")).otherwise(
        estimate_with_shrinkage("days")
    )
    new_orders = skew_safe_join(
        orders.filter(F.col("ordered_at") >= timestamp_literal(cutoff)),
        supplier_stats,
        ["tenant_id", "supplier_id"],
    )
    return skew_safe_join(new_orders, tenant_stats, ["tenant_id"]).select(
        "tenant_id",
        "po_number",
        "ordered_at",
        quoted,
        predicted.alias("predicted_days"),
        actual,
    )


def lead_time_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error in days of the model and of the quotes, over received orders with a quote."""
    actual = F.col("actual_days")
    return predictions.dropna(subset=["quoted_days", "actual_days"]).agg(
        F.count("*").alias("orders"),
        F.avg(F.abs(F.col("predicted_days") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("quoted_days") - actual)).alias("quote_error"),
    )
