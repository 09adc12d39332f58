"""Range sharding with sampled splitters, using only DataFrame functions.

Keys are sampled with size-weighted probability, and the sample quantiles become splitters (range boundaries).
The resulting ranges are measured exactly, and oversized ranges are resampled and subdivided.
Adjacent ranges are then grouped into shards. Planning reads only keys and sizes; the full records are
shuffled once, into partitions of bounded size, so a large shard is built by multiple tasks.
"""

import json
import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, Window, functions as F
from pyspark.sql.types import ArrayType, DataType

from tallylake.functions.columns import named, total
from tallylake.llm.rows import carried, deterministic_uniform
from tallylake.operators.keyed import with_column_evaluated_once
from tallylake.session import materialize_with_metrics

# Minimum range size limit as a fraction of total bytes. Bounds the number of splitters at any table size.
_MIN_RANGE_FRACTION = 1 / 50_000
# Maximum subranges per range in one iteration. Bounds the sample that a single task sorts.
_FAN_OUT = 256
_SAMPLES_PER_SUBRANGE = 24
# Target subrange size as a fraction of the limit, leaving headroom for sampling error.
_FILL_FACTOR = 0.6

# A point is a (key, side, id) sort key. Records use _WITHIN; splitters may also sort just before or after a key.
_BEFORE, _WITHIN, _AFTER = range(3)

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def assign_shards(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    id_col: str = "doc_id",
    tolerance: float = 0.02,
    part_bytes: int = 256 << 20,
) -> DataFrame:
    """Add a ``shard`` (a range of ``key``) and a ``slot`` (position in the shard by key and id), both zero-based.

    Shards are balanced by total ``size``: each deviates from the mean by at most about ``tolerance`` times the
    mean plus the largest record. Records with the same key share a shard; a key group that would cross a shard
    boundary is deferred to the next shard. A group is split by id only when balance requires it, for example when
    it is larger than a shard. Records with the same key and id, such as duplicate rows, always get consecutive slots.

    Null keys and ids sort first, and a size that is null or below 1 counts as 1. Trailing shards stay empty if
    there are fewer records than shards, or if that few records hold nearly all the bytes. Empty input returns no
    rows, and existing columns with the output names are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = df.select(
        carried(df, ("shard", "slot")),
        F.struct(
            key.alias("key"), F.lit(_WITHIN).alias("side"), named(id_col).alias("id")
        ).alias("point"),
        F.greatest(size.cast("long"), F.lit(1)).alias("bytes"),
    )
    sizes, total_bytes = materialize_with_metrics(
        keyed_df.groupBy("point").agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("records")
        ),
        total("bytes"),
    )
    max_range_bytes = max(
        min(tolerance * total_bytes / num_shards, part_bytes),
        _MIN_RANGE_FRACTION * total_bytes,
    )
    splitters, ranges = _compute_ranges(sizes, max_range_bytes)

    assignments = list(
        _plan_partitions(
            _group_ranges_by_shard(ranges, num_shards, max_range_bytes), part_bytes
        )
    )
    assignment = _lookup_by_range(assignments, "part int, shard int, first_slot long")
    assigned_df = _with_range(keyed_df, splitters).select(
        "row", "point", F.inline(F.array(assignment))
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("part").orderBy("point"))
        - 1
    )
    num_partitions = assignments[-1]["part"] + 1 if assignments else 1
    return assigned_df.repartitionById(num_partitions, "part").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write each shard to a new ``shard=<number>`` directory, in files sorted by slot, and read the result back."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def _json_array_literal(json_values: Iterable[str], element_type: DataType) -> Column:
    """Build a constant array from JSON strings, using a single literal to avoid one call per element."""
    return F.from_json(
        F.lit(f"[{','.join(json_values)}]"),
        ArrayType(element_type),
        _TIMESTAMP_FORMAT_OPTIONS,
    )


def _lookup_by_range(entries: Sequence[dict], schema: str) -> Column:
    """Look up the entry for a row's ``range`` as a struct with the given schema. Fields are null if it is missing."""
    json_by_range = {entry["range"]: json.dumps(entry) for entry in entries}
    json_values = (
        json_by_range.get(range_id, "{}")
        for range_id in range(max(json_by_range, default=0) + 1)
    )
    return F.get(_json_array_literal(json_values, DataType.fromDDL(schema)), "range")


def _with_range(df: DataFrame, splitters: set[str]) -> DataFrame:
    """Add ``range``, the number of splitters less than or equal to the row's point, using binary search."""
    boundaries = F.sort_array(
        _json_array_literal(sorted(splitters), df.schema["point"].dataType)
    )
    strides = F.lit(
        [1 << power for power in range(len(splitters).bit_length(), -1, -1)]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) <= F.col("point"), index + stride
        ).otherwise(index)

    return with_column_evaluated_once(
        df, "range", F.aggregate(strides, F.lit(0), advance)
    )


def _compute_ranges(
    sizes: DataFrame, max_range_bytes: float
) -> tuple[set[str], list[Row]]:
    """Return JSON splitters and their sorted ranges, refined until only single-point ranges exceed the size limit."""
    splitters: set[str] = set()
    key_hash = F.xxhash64("point.key")
    aggregates = [
        F.sum("bytes").alias("bytes"),
        F.sum("records").alias("records"),
        F.count("*").alias("points"),
    ]
    aggregates.append(
        F.when(F.min(key_hash) == F.max(key_hash), F.min(key_hash)).alias("only_key")
    )
    for seed in count():
        bucketed_df = _with_range(sizes, splitters)
        ranges = sorted(bucketed_df.groupBy("range").agg(*aggregates).collect())
        oversized = [
            row for row in ranges if row.bytes > max_range_bytes and row.points > 1
        ]
        new_splitters = (
            _sample_splitters(bucketed_df, oversized, max_range_bytes, seed) - splitters
            if oversized
            else None
        )
        if not new_splitters:
            return splitters, ranges
        splitters |= new_splitters


def _sample_splitters(
    bucketed_df: DataFrame, oversized: Sequence[Row], max_range_bytes: float, seed: int
) -> set[str]:
    """Choose splitters from a size-weighted sample to divide each oversized range into subranges below the limit.

    Splitters are placed before and after the key at each quantile. A key is split only if it is alone in its range.
    """

    def plan_split(row: Row) -> dict:
        num_subranges = min(
            _FAN_OUT, math.ceil(row.bytes / (_FILL_FACTOR * max_range_bytes))
        )
        spacing = row.bytes / (num_subranges * _SAMPLES_PER_SUBRANGE)
        return {
            "range": row.range,
            "pieces": num_subranges,
            "spacing": spacing,
            "is_one_key": row.only_key is not None,
        }

    point = F.col("point")
    split_plan = _lookup_by_range(
        [*map(plan_split, oversized)], "pieces int, spacing double, is_one_key boolean"
    )
    planned_df = bucketed_df.select("*", F.inline(F.array(split_plan)))
    sample = planned_df.filter(
        deterministic_uniform(seed, point) * F.col("spacing") < F.col("bytes")
    )
    # Weight each sampled point by the sampling interval in bytes or its own size, whichever is larger.
    weight = F.greatest("bytes", "spacing")
    window = Window.partitionBy("range").orderBy(point)
    total_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sample = sample.withColumns(
        {"reached": F.sum(weight).over(window), "step": total_weight / F.col("pieces")}
    )
    next_quantile = F.floor((F.col("reached") - weight) / F.col("step")) + 1
    quantiles = sample.filter(
        (next_quantile * F.col("step") <= F.col("reached"))
        & (next_quantile < F.col("pieces"))
    )

    key_bounds = (
        point.withField("side", F.lit(side)).dropFields("id")
        for side in (_BEFORE, _AFTER)
    )
    candidates = [
        F.to_json(candidate, _TIMESTAMP_FORMAT_OPTIONS)
        for candidate in (point, *key_bounds)
    ]
    splitters = F.when(F.col("is_one_key"), F.array(candidates[:1])).otherwise(
        F.array(candidates[1:])
    )
    return {
        splitter for (splitter,) in quantiles.select(F.explode(splitters)).collect()
    }


def _group_ranges_by_shard(
    ranges: Sequence[Row], num_shards: int, max_range_bytes: float
) -> Iterator[list[Row]]:
    """Greedily assign ranges to shards in order, targeting an equal share of the remaining bytes for each shard."""

    def sum_bytes(group: Iterable[Row]) -> int:
        return sum(row.bytes for row in group)

    def group_key(row: Row) -> tuple:
        return ("range", row.range) if row.only_key is None else ("key", row.only_key)

    pending = deque(list(group) for _, group in groupby(ranges, group_key))
    bytes_left = sum_bytes(ranges)
    for shards_left in range(num_shards, 0, -1):
        free_bytes = target_bytes = bytes_left / shards_left
        assigned, deferred = [], deque()
        while pending or deferred:
            can_defer, group = bool(pending), (pending or deferred).popleft()
            if sum_bytes(group) <= free_bytes + max_range_bytes / 2 or (
                len(group) == 1 and (sum_bytes(group) <= 2 * free_bytes or not assigned)
            ):
                assigned += group
                free_bytes -= sum_bytes(group)
            elif len(group) == 1 or free_bytes <= max_range_bytes / 2:
                (pending if can_defer else deferred).appendleft(group)
                break
            elif can_defer and sum_bytes(group) <= target_bytes:
                deferred.append(group)
            else:
                pending.extendleft([row] for row in reversed(group))
        pending.extendleft(reversed(deferred))
        bytes_left -= sum_bytes(assigned)
        yield sorted(assigned)


def _plan_partitions(
    ranges_by_shard: Iterable[list[Row]], part_bytes: int
) -> Iterator[dict]:
    """Split shards into partitions, one per task, and yield each range's shard, partition and its ``first_slot``."""
    partition_id = -1
    for shard, ranges in enumerate(ranges_by_shard):
        used_bytes, next_slot = math.inf, 0
        for row in ranges:
            if used_bytes + row.bytes > part_bytes:
                partition_id = partition_id + 1
                used_bytes = 0
                first_slot = next_slot
            yield {
                "range": row.range,
                "part": partition_id,
                "shard": shard,
                "first_slot": first_slot,
            }
            used_bytes = used_bytes + row.bytes
            next_slot = next_slot + row.records
