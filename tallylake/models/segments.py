"""Cluster warehouses by stock health using per-tenant k-means, processing all tenants together in each iteration."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Row, functions as F

from tallylake.functions.coverage import (
    CRITICAL,
    HEALTHY,
    LOW,
    OUT_OF_STOCK,
    OVERSTOCKED,
    has_status,
)
from tallylake.session import MAX_TENANTS, collect_at_most, materialize
from tallylake.sources.tables import create_local_df

# Warehouse profile column -> the stock status whose share it holds.
STATUS_SHARE_COLUMNS = {
    "out_share": OUT_OF_STOCK,
    "critical_share": CRITICAL,
    "low_share": LOW,
    "healthy_share": HEALTHY,
    "overstocked_share": OVERSTOCKED,
}

# Maximum centroid shift at convergence. No warehouse is then closer to another centroid by more than twice this value.
_CONVERGENCE_TOLERANCE = 0.009
# Identical profiles can have a sum of squared errors this large from floating-point error alone.
_VARIANCE_EPSILON = 1e-20

Centroids = dict[str, list[list[float]]]


def warehouse_segments(
    health_df: DataFrame, num_segments: int = 3, min_positions: int = 5
) -> DataFrame:
    """Return each warehouse's share of positions per status and its ``segment`` within the tenant.

    Each tenant starts with one segment. The segment with the largest sum of squared errors is split until there are
    ``num_segments``, while centroids are updated until they converge. The algorithm is deterministic.
    """
    profiles_df = materialize(
        health_df.groupBy("tenant_id", "warehouse_code")
        .agg(
            F.count("*").alias("positions"),
            *(
                (F.count_if(has_status(status)) / F.count("*")).alias(name)
                for name, status in STATUS_SHARE_COLUMNS.items()
            ),
        )
        .filter(F.col("positions") >= min_positions)
    )
    centroids: Centroids = {}
    assigned_df = profiles_df.withColumn("segment", F.lit(0))
    while True:
        updated_centroids = {}
        for tenant, segment_stats in _summarise_segments(
            assigned_df, num_segments
        ).items():
            old = centroids.get(tenant, [])
            new = _update_centroids(segment_stats, num_segments)
            if (
                not len(old) == len(segment_stats) == len(new)
                or max(map(math.dist, old, new)) > _CONVERGENCE_TOLERANCE
            ):
                updated_centroids[tenant] = new
        if not updated_centroids:
            return _assign_segments(profiles_df, centroids)
        centroids |= updated_centroids
        assigned_df = _assign_segments(profiles_df, updated_centroids)


def _assign_segments(profiles_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign each profile the index of its nearest centroid, keeping only the tenants in ``centroids``."""
    rows = [
        {"tenant_id": tenant, "centres": tenant_centroids}
        for tenant, tenant_centroids in centroids.items()
    ]
    centroids_df = create_local_df(
        profiles_df.sparkSession, rows, "tenant_id string, centres array<array<double>>"
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - centre[{index}], 2)"
        for index, name in enumerate(STATUS_SHARE_COLUMNS)
    )
    return (
        profiles_df.join(F.broadcast(centroids_df), "tenant_id")
        .withColumn(
            "distances", F.expr(f"transform(centres, centre -> {squared_distance_sql})")
        )
        .select(
            *profiles_df.columns,
            F.expr(
                "int(array_position(distances, array_min(distances)) - 1) AS segment"
            ),
        )
    )


def _summarise_segments(
    assigned_df: DataFrame, num_segments: int
) -> dict[str, list[Row]]:
    """Collect the size, mean and standard deviation of each tenant's non-empty segments, ordered by segment index."""
    stats_df = assigned_df.groupBy("tenant_id", "segment").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, STATUS_SHARE_COLUMNS)).alias("mean"),
        F.array(*map(F.stddev_pop, STATUS_SHARE_COLUMNS)).alias("spread"),
    )
    stats_by_tenant = defaultdict(list)
    for row in sorted(
        collect_at_most(stats_df, MAX_TENANTS * num_segments, "segments")
    ):
        stats_by_tenant[row.tenant_id].append(row)
    return stats_by_tenant


def _update_centroids(segment_stats: list[Row], num_segments: int) -> list[list[float]]:
    """Return the segment means as the new centroids.

    If there are too few, split the segment with the largest sum of squared errors along its highest-variance feature.
    """
    centroids = [list(segment.mean) for segment in segment_stats]
    sse = [segment.size * np.square(segment.spread).sum() for segment in segment_stats]
    if len(centroids) < num_segments and max(sse) > _VARIANCE_EPSILON:
        split_index = int(np.argmax(sse))
        feature_index = int(np.argmax(segment_stats[split_index].spread))
        centroids.append(list(centroids[split_index]))
        centroids[split_index][feature_index] -= (
            segment_stats[split_index].spread[feature_index] / 1000
        )
        centroids[-1][feature_index] += (
            segment_stats[split_index].spread[feature_index] / 1000
        )
    return centroids
