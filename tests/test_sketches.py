"""Tests that compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallylake.operators.sketches import find_heavy_hitters
from tallylake.queries import quality, sql
from tests.helpers import connect_duckdb, settings, collect_tuples

READINGS = f"({sql.load_statement('parsed_readings')})"


def test_approx_assortment_is_within_five_percent(spark, large_dir):
    exact = connect_duckdb(large_dir).execute(
        f"""SELECT tenant_id, strftime(extracted_at, '%Y-%m') AS stock_month, _region, _country,
            count(*), count(DISTINCT matnr), count(DISTINCT (matnr, lgort))
        FROM {READINGS} WHERE labst > 0 AND extracted_at IS NOT NULL
        GROUP BY tenant_id, stock_month, ROLLUP (_region, _country)"""
    )
    expected = {row[:4]: row[4:] for row in exact.fetchall()}
    approx_rows = collect_tuples(quality.approx_assortment(spark, large_dir))
    for tenant, month, level, region, country, reading_count, *estimates in approx_rows:
        exact_reading_count, *exact_distinct_counts = expected.pop(
            (tenant, month, region, country)
        )
        assert level == (
            "global" if region is None else "region" if country is None else "country"
        )
        assert reading_count == exact_reading_count
        assert estimates == pytest.approx(exact_distinct_counts, rel=0.05, abs=2)
    assert not expected


def test_lag_quantiles_are_within_rank_error(spark, large_dir):
    exact = connect_duckdb(large_dir).execute(
        f"""SELECT tenant_id, _country, list_sort(list((epoch_us(_landed_at) - epoch_us(extracted_at)) / 1e6))
        FROM (
            SELECT * FROM {READINGS}
            QUALIFY row_number() OVER (PARTITION BY tenant_id, _partition, _offset ORDER BY _landed_at) = 1
        )
        WHERE extracted_at IS NOT NULL GROUP BY ALL"""
    )
    expected = {(tenant, country): lags for tenant, country, lags in exact.fetchall()}
    for tenant, country, message_count, *quantiles, max_lag in collect_tuples(
        quality.approx_landing_lag(spark, large_dir)
    ):
        lags = expected.pop((tenant, country))
        assert (message_count, max_lag) == (len(lags), lags[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert bisect_right(lags, estimate) >= (probability - 0.002) * message_count
            assert bisect_left(lags, estimate) < (probability + 0.002) * message_count
    assert not expected


def test_heavy_hitters_are_complete_and_within_error_bounds(spark, large_dir):
    exact = connect_duckdb(large_dir).execute(
        """SELECT tenant_id, kind, code, count(*), sum(count(*)) OVER (PARTITION BY tenant_id, kind)
        FROM (
            SELECT tenant_id, unnest(['product', 'warehouse']) AS kind, unnest([matnr, lgort]) AS code
            FROM stock_readings
        )
        GROUP BY tenant_id, kind, code"""
    )
    expected = {row[:3]: row[3:] for row in exact.fetchall()}
    for *key, estimate, tenant_row_count in collect_tuples(
        quality.approx_busiest_codes(spark, large_dir)
    ):
        exact_count, total_count = expected.pop(tuple(key))
        assert tenant_row_count == total_count
        assert (
            exact_count >= 0.008 * total_count
            and abs(estimate - exact_count) <= 0.002 * total_count
        )
    assert all(
        exact_count < 0.01 * total_count
        for exact_count, total_count in expected.values()
    )


def test_finds_heavy_hitter_at_threshold_among_many_rare_codes(spark):
    row_id = F.col("id")
    code = (
        F.when(row_id % 100 == 0, "busy")
        .when(row_id % 150 == 1, "quiet")
        .otherwise(row_id.cast("string"))
    )
    readings_df = spark.range(0, 100_000, 1, 4).select(
        F.lit("acme").alias("tenant_id"), code.alias("matnr"), F.lit("").alias("lgort")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1500"}):
        (_, warehouse_estimate), (code, estimate) = collect_tuples(
            find_heavy_hitters(readings_df), "code", "est_rows"
        )
    assert (warehouse_estimate, code) == (100_000, "busy")
    assert 900 <= estimate < 1000
