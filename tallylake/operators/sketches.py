"""Approximate aggregations using sketches: each task emits fixed-size summaries, however many rows it reads."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tallylake.functions.parsing import parse_time
from tallylake.functions.times import SECOND, elapsed, utc_month
from tallylake.operators.health import aggregate_by_org_level
from tallylake.operators.keyed import (
    key_hash,
    skew_safe_join,
    with_column_evaluated_once,
)
from tallylake.session import materialize, portable

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

# Code kind -> Bronze column name.
_CODE_COLUMNS = {"product": "matnr", "warehouse": "lgort"}


def estimate_assortment(readings: DataFrame) -> DataFrame:
    """Estimate distinct counts of in-stock products and positions per month and organisation level.

    HyperLogLog sketches are built once per country and merged for the higher levels.
    """
    in_stock = with_column_evaluated_once(
        readings.filter(F.col("labst") > 0),
        "stock_month",
        utc_month(parse_time(F.col("_extracted_at"))),
    ).filter(F.col("stock_month").isNotNull())
    # Hash first so that empty codes are counted; the sketch would otherwise skip them.
    hashed_keys = {
        "est_products": F.xxhash64("matnr"),
        "est_positions": F.xxhash64("matnr", "lgort"),
    }
    country_sketches = in_stock.groupBy(
        "tenant_id", "stock_month", "_region", "_country"
    ).agg(
        F.count("*").alias("readings"),
        *(
            F.hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in hashed_keys.items()
        ),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hashed_keys
    ]
    return aggregate_by_org_level(
        country_sketches,
        ["tenant_id", "stock_month"],
        [F.sum("readings").alias("readings"), *estimates],
    )


def estimate_landing_lag(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag between a message's extraction and its first landing, per country."""
    message_keys = ("tenant_id", "_partition", "_offset")
    lag = elapsed(parse_time(F.col("_extracted_at")), "_landed_at", SECOND)
    first_landings = (
        with_column_evaluated_once(readings, "lag", lag)
        .groupBy(key_hash(message_keys), *message_keys)
        .agg(F.min(F.struct("_landed_at", "_country", "lag")).alias("first"))
        .select("tenant_id", "first.*")
        .filter(F.col("lag").isNotNull())
    )
    quantiles = F.percentile_approx(
        "lag", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return first_landings.groupBy("tenant_id", "_country").agg(
        F.count("*").alias("messages"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("lag").alias("max_lag_seconds"),
    )


def find_heavy_hitters(
    readings: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find the products and warehouses that appear in at least ``min_share`` of their tenant's rows.

    ``est_rows`` never overestimates, and underestimates by at most ``tolerance`` of the tenant's rows. Every
    code that reaches ``min_share`` is therefore returned, and none below ``min_share - tolerance``.
    """
    summaries = readings.select("tenant_id", *_CODE_COLUMNS.values()).mapInArrow(
        partial(_sketch_frequent_codes, counters=round(1 / tolerance)),
        "tenant_id string, code_kind string, code string, rows long",
    )
    merged = materialize(
        summaries.groupBy("tenant_id", "code_kind", "code").agg(
            F.sum("rows").alias("est_rows")
        )
    )
    is_total = F.col("code_kind").isNull()
    totals = merged.filter(is_total).select(
        "tenant_id", F.col("est_rows").alias("tenant_rows")
    )
    code_counts = skew_safe_join(merged.filter(~is_total), totals, ["tenant_id"])
    return code_counts.filter(
        F.col("est_rows") >= F.col("tenant_rows") * (min_share - tolerance)
    )


@portable
def _sketch_frequent_codes(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a mergeable Misra-Gries summary per tenant and code kind, plus tenant row counts (null ``code_kind``)."""
    summaries: dict[tuple[str, str], pa.Table] = {}
    tenant_row_counts: dict[str, int] = defaultdict(int)
    for batch in batches:
        for tenant in pc.unique(batch["tenant_id"]).to_pylist():
            tenant_batch = batch.filter(pc.equal(batch["tenant_id"], tenant))
            tenant_row_counts[tenant] += tenant_batch.num_rows
            for kind, column in _CODE_COLUMNS.items():
                counts = pa.table(
                    pc.value_counts(tenant_batch[column].cast(pa.string())).flatten(),
                    ["code", "rows"],
                )
                summaries[tenant, kind] = _merge_summaries(
                    summaries.get((tenant, kind), counts.slice(0, 0)), counts, counters
                )
    schema = pa.schema(
        {
            "tenant_id": pa.string(),
            "code_kind": pa.string(),
            "code": pa.string(),
            "rows": pa.int64(),
        }
    )
    records = [
        {"tenant_id": tenant, "rows": row_count}
        for tenant, row_count in tenant_row_counts.items()
    ]
    for (tenant, kind), summary in summaries.items():
        records += [
            {"tenant_id": tenant, "code_kind": kind, **record}
            for record in summary.to_pylist()
        ]
    yield pa.RecordBatch.from_pylist(records, schema)


def _merge_summaries(summary: pa.Table, counts: pa.Table, counters: int) -> pa.Table:
    """Sum two count tables and, if needed, decrement all counts so that at most ``counters`` stay positive."""
    merged = (
        pa.concat_tables([summary, counts])
        .group_by("code", use_threads=False)
        .aggregate([("rows", "sum")])
    )
    row_counts = merged["rows_sum"]
    if len(row_counts) > counters:
        row_counts = pc.subtract(row_counts, row_counts.sort("descending")[counters])
    return pa.table([merged["code"], row_counts], ["code", "rows"]).filter(
        pc.greater(row_counts, 0)
    )
