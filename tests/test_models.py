"""Test that models beat their baselines on held-out data without temporal or cross-tenant leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallylake.functions.parsing import parse_time
from tallylake.functions.times import timestamp_literal, utc
from tallylake.models import demand, lead_time, linear, segments, stockout
from tallylake.models.linear import Feature, fit_per_tenant
from tallylake.operators.health import compute_market_demand
from tallylake.queries import learning, sql
from tallylake.queries.inputs import Inputs
from tallylake.sources.tables import create_local_df
from tests.helpers import assert_same_rows, connect_duckdb, table, collect_tuples

MAY, LAST_WEEK = utc(2026, 5, 1), utc(2026, 5, 25)


def tenant_history_before(readings_df, cutoff):
    """Return the rows for tenant "tarnwick" extracted before the cutoff."""
    return readings_df.where(
        (F.col("tenant_id") == "tarnwick")
        & (parse_time(F.col("_extracted_at")) < timestamp_literal(cutoff))
    )


def test_regressions_recover_per_tenant_weights(spark):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=8000)
    slopes = np.tile([2.0, -1.0], 4000)
    outcomes = rng.random(8000) < 1 / (1 + np.exp(-(slopes * inputs - 1)))
    train_df = spark.createDataFrame(
        pd.DataFrame(
            {
                "tenant_id": np.tile(["a", "b"], 4000),
                "x": inputs,
                "y": slopes * inputs - 1,
                "outcome": outcomes,
            }
        )
    )
    features = {"constant": Feature(F.lit(1)), "x": Feature(F.col("x"))}
    for label, logistic, tolerance in (("y", False, 0.01), ("outcome", True, 0.2)):
        weights = fit_per_tenant(train_df, features, F.col(label), logistic).weights
        assert [*weights["a"], *weights["b"]] == pytest.approx(
            [-1, 2, -1, -1], abs=tolerance
        )


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_NEWTON_STEPS", 1)
    train_df = spark.range(100).withColumn("tenant_id", F.lit("acme"))
    with pytest.raises(ArithmeticError, match="acme did not converge"):
        fit_per_tenant(
            train_df, {"constant": Feature(F.lit(1))}, F.col("id") > 5, logistic=True
        )


def test_demand_forecast(spark, large_dir):
    predictions_df = learning.demand_forecast_model(spark, large_dir)
    expected = connect_duckdb(large_dir).execute(
        f"""SELECT tenant_id, product_sku, _region, _country,
            coalesce(sum(used) FILTER (period = '2026-04'), 0), coalesce(sum(used) FILTER (period = '2026-05'), 0)
        FROM ({sql.load_statement("monthly_usage")}) GROUP BY 1, 2, 3, 4 HAVING min(period) < '2026-05'"""
    )
    assert_same_rows(
        collect_tuples(predictions_df.drop("predicted_demand")), expected.fetchall()
    )

    predicted, baseline, actual = np.log1p(
        collect_tuples(
            predictions_df, "predicted_demand", "baseline_demand", "actual_demand"
        )
    ).T
    errors = [
        np.sqrt(np.mean((forecast - actual) ** 2)) for forecast in (predicted, baseline)
    ]
    assert predicted.min() >= 0 and errors[0] <= 0.95 * errors[1]
    assert list(demand.forecast_errors(predictions_df).first()) == pytest.approx(
        [*errors, 0]
    )

    single_tenant_df = demand.forecast_demand(
        tenant_history_before(Inputs(spark, large_dir).readings(), MAY), "2026-05"
    )
    assert collect_tuples(single_tenant_df.drop("actual_demand")) == collect_tuples(
        predictions_df.where("tenant_id = 'tarnwick'").drop("actual_demand")
    )
    market_demand_df = compute_market_demand(
        demand.as_forecast_records(single_tenant_df, "2026-05"), "2026-05"
    )
    assert collect_tuples(market_demand_df) == collect_tuples(
        single_tenant_df, *market_demand_df.columns
    )


def test_stockout_risk(spark, large_dir):
    scored_df = learning.stockout_risk_model(spark, large_dir)
    expected = connect_duckdb(large_dir).execute(
        f"""SELECT tenant_id, product_sku, warehouse_code,
            arg_max(quantity, extracted_at) FILTER (extracted_at < '2026-05-25') AS last_quantity,
            bool_or(quantity <= 0 AND extracted_at >= '2026-05-25' AND extracted_at < '2026-06-01')
        FROM ({sql.load_statement("series_entries")}) GROUP BY 1, 2, 3 HAVING last_quantity > 0"""
    )
    assert_same_rows(collect_tuples(scored_df.drop("risk_score")), expected.fetchall())

    auc_by_tenant = dict(stockout.area_under_curve(scored_df).collect())
    num_evaluated = 0
    for tenant, tenant_pdf in scored_df.toPandas().groupby("tenant_id"):
        assert tenant_pdf["risk_score"].between(0, 1).all()
        n_pos = tenant_pdf["ran_out"].sum()
        n_neg = (~tenant_pdf["ran_out"]).sum()
        if min(n_pos, n_neg) >= 30:
            auc = (
                tenant_pdf["risk_score"].rank()[tenant_pdf["ran_out"]].sum()
                - n_pos * (n_pos + 1) / 2
            ) / (n_pos * n_neg)
            assert auc >= 0.8 and auc_by_tenant[tenant] == pytest.approx(auc)
            num_evaluated += 1
    assert num_evaluated

    single_tenant_df = stockout.stockout_risk(
        tenant_history_before(Inputs(spark, large_dir).readings(), LAST_WEEK), LAST_WEEK
    )
    assert_same_rows(
        collect_tuples(single_tenant_df.drop("ran_out")),
        collect_tuples(scored_df.where("tenant_id = 'tarnwick'").drop("ran_out")),
    )


def test_lead_time_model_beats_quoted_baseline(spark, large_dir):
    predictions_df = learning.lead_time_model(spark, large_dir)
    expected = connect_duckdb(large_dir).execute(
        f"""SELECT tenant_id, po_number, ordered_at,
            (epoch_us(v.expected_delivery) - epoch_us(ordered_at)) / 86400e6,
            (epoch_us(received_at) - epoch_us(ordered_at)) / 86400e6
        FROM ({sql.load_statement("silver_purchase_orders")})
        JOIN ({sql.load_statement("order_versions")}) v USING (tenant_id, po_number)
        WHERE ordered_at >= '2026-05-01' AND extracted_at = ordered_at
        QUALIFY row_number() OVER (PARTITION BY tenant_id, po_number ORDER BY record_id) = 1"""
    )
    assert_same_rows(
        collect_tuples(predictions_df.drop("predicted_days")), expected.fetchall()
    )

    orders_pdf = predictions_df.toPandas()
    assert (orders_pdf["predicted_days"] >= 0).all()
    received_pdf = orders_pdf.dropna()
    errors = [
        (received_pdf[column] - received_pdf["actual_days"]).abs().mean()
        for column in ("predicted_days", "quoted_days")
    ]
    assert len(received_pdf) >= 200 and errors[0] <= 0.85 * errors[1]
    assert list(lead_time.lead_time_errors(predictions_df).first()) == pytest.approx(
        [len(received_pdf), *errors]
    )


def test_lead_times_ignore_later_receipts_and_other_tenants(spark):
    def make_order_versions(
        po_number, ordered_at, expected_delivery, received_at=None, tenant="acme"
    ):
        common_fields = {
            "tenant_id": tenant,
            "po_number": po_number,
            "supplier_id": "S",
            "product_sku": "A",
            "quantity": 1,
            "country": "",
        }
        open_version = {
            **common_fields,
            "record_id": 1,
            "status": "open",
            "_extracted_at": ordered_at,
            "expected_delivery": expected_delivery,
        }
        return [
            open_version,
            {
                **open_version,
                "record_id": 2,
                "status": "received",
                "_extracted_at": received_at,
            },
        ]

    versions = [
        *make_order_versions(
            "five times as long", "2026-04-01", "2026-04-03", "2026-04-11"
        ),
        *make_order_versions("likewise", "2026-04-02", "2026-04-04", "2026-04-12"),
        *make_order_versions("mistyped year", "2026-04-02", "2062-04-04", "2026-04-12"),
        *make_order_versions(
            "received too late to learn from", "2026-04-01", "2026-04-06", "2026-05-20"
        ),
        *make_order_versions(
            "foreign", "2026-04-01", "2026-04-06", "2026-04-02", tenant="other"
        ),
        *make_order_versions("new", "2026-05-01", "2026-05-04", "2026-05-02"),
        *make_order_versions("unquoted", "2026-05-01", None),
    ]
    predictions_df = lead_time.predict_lead_times(
        table(spark, "purchase_order_records", versions), MAY
    )
    days_by_order = dict(collect_tuples(predictions_df, "po_number", "predicted_days"))
    assert days_by_order == pytest.approx({"new": 15, "unquoted": 10}, rel=1e-3)


def test_segment_count_does_not_exceed_distinct_profiles(spark):
    statuses = {
        "alike": ["LOW"] * 7,
        "two": ["LOW", "LOW", "HEALTHY"],
        "three": ["LOW"] * 9 + ["HEALTHY", "CRITICAL"],
    }
    rows = [
        {"tenant_id": tenant, "warehouse_code": str(i), "stock_status": status}
        for tenant, tenant_statuses in statuses.items()
        for i, dominant_status in enumerate(tenant_statuses)
        for status in [dominant_status] * 5 + ["OVERSTOCKED"] * 2
    ]
    segments_df = segments.warehouse_segments(
        create_local_df(
            spark, rows, "tenant_id string, warehouse_code string, stock_status string"
        )
    )
    assert sorted(set(collect_tuples(segments_df, "tenant_id", "segment"))) == [
        ("alike", 0),
        *(("three", segment) for segment in range(3)),
        *(("two", segment) for segment in range(2)),
    ]
