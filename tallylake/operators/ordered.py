"""Skew-safe window functions.

A window processes each group in a single task, which does not scale to a tenant-wide ranking or a
hot position that accounts for a third of the feed. :class:`OrderedGroups` range-partitions such
groups into slices, evaluates the window within each slice, and propagates one summary row per slice
to the others. Results are exact for any split points, and without a large group the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from tallylake.functions.columns import all_of, total
from tallylake.operators.keyed import (
    key_hash,
    get_latest_per_key,
    with_column_evaluated_once,
)
from tallylake.session import materialize, materialize_with_metrics

# Groups with at most this many rows are never split.
MAX_UNSLICED_ROWS_KEY = "spark.tallylake.wholeGroupRows"
_DEFAULT_MAX_UNSLICED_ROWS = 100_000
_SAMPLED_ROWS_AT_LIMIT = 500
_SPLIT_POINTS_AT_LIMIT = 8


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    inside: Callable[[WindowSpec], Column]
    """Compute the local result from the rows in the same slice."""
    summary: Callable[[Column], Column]
    """Given the sort key, compute the partial aggregate that other slices need."""
    carried: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-over value from the summaries of the other slices."""
    merged: Callable[[Column, Column], Column]
    """Combine the local result and the carry-over value into the final result."""


def _build_offset_function(
    value: Column | str,
    offset_fn: Callable[..., Column],
    boundary_fn: Callable[..., Column],
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from a missing row.
    wrapped = F.named_struct(F.lit("value"), value)
    return SlicedWindowFunction(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=lambda order: boundary_fn(wrapped, order),
        carried=lambda summary, window: offset_fn(summary).over(window),
        merged=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _build_running_aggregate(
    value: Column | str, agg_fn: Callable[..., Column], merge_fn: Callable[..., Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda window: agg_fn(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: agg_fn(value),
        carried=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        merged=merge_fn,
    )


def lag(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value, or null for the first row of a group."""
    return _build_offset_function(value, F.lag, F.max_by)


def lead(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row of a group."""
    return _build_offset_function(value, F.lead, F.min_by)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum up to and including the current row, treating nulls as 0."""
    return _build_running_aggregate(
        value,
        F.sum,
        lambda local, carry: F.coalesce(local + carry, local, carry, F.lit(0)),
    )


def running_min(value: Column | str) -> SlicedWindowFunction:
    """Return the minimum non-null value up to and including the current row."""
    return _build_running_aggregate(value, F.min, F.least)


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum non-null value up to and including the current row."""
    return _build_running_aggregate(value, F.max, F.greatest)


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def _get_max_unsliced_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            MAX_UNSLICED_ROWS_KEY, str(_DEFAULT_MAX_UNSLICED_ROWS)
        )
    )


def _join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join a lookup table with at most one row per slice. Null keys match, as they do in a window."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(
        F.broadcast(lookup.withColumnsRenamed(key_aliases)), join_condition, how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class OrderedGroups:
    """A window specification: partition ``keys``, sort ``order`` and split points for large groups.

    The order is ascending with nulls first and must be unique within a group. Negate a numeric
    column to sort it in descending order.
    """

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    many_copies: bool = False
    """Whether the sample shows more duplicates of a single key and sort value than fit in a slice."""

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Choose split points by sampling ``rows``, either the window's input or a cheaper superset of it.

        A group is split if it would fill more than half of an average shuffle partition. This limits
        the split points, and all broadcast data, to about 16 per shuffle partition at any data size.
        """
        max_unsliced_rows = _get_max_unsliced_rows(rows)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_unsliced_rows)
        groups = cls(tuple(keys), tuple(order))
        sample = (
            rows.sample(fraction, seed=1)
            .select(*keys, F.struct(*order).alias("point"))
            .persist()
        )
        try:
            group_sizes = sample.groupBy(*keys).count()
            sample_size, max_group_size = group_sizes.agg(
                total("count"), F.max("count")
            ).first()
            threshold = max(
                max_unsliced_rows * fraction, sample_size / (2 * num_partitions)
            )
            if (max_group_size or 0) <= threshold:
                return groups
            candidates = sample.sample(
                min(0.5, _SPLIT_POINTS_AT_LIMIT / threshold), seed=2
            )
            large_group_points = _join_null_safe(
                candidates,
                group_sizes.filter(F.col("count") > threshold),
                keys,
                "left_semi",
            )
            split_points = large_group_points.groupBy(*keys).agg(
                F.sort_array(F.collect_set("point")).alias("_cuts")
            )
            arrow_table = split_points.toArrow()
            max_split_points = max(map(len, arrow_table["_cuts"]), default=0)
            split_points = rows.sparkSession.createDataFrame(
                arrow_table, split_points.schema
            )
            hot_keys = (
                sample.groupBy(*keys, "point")
                .count()
                .filter(F.col("count") > threshold)
            )
            return replace(
                groups,
                cuts=split_points,
                most_cuts=max_split_points,
                many_copies=not hot_keys.isEmpty(),
            )
        finally:
            sample.unpersist()

    @classmethod
    def store(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> tuple[DataFrame, "OrderedGroups"]:
        """Materialize ``rows`` to avoid recomputation, then choose split points unless the input is too small to split."""
        materialized, row_count = materialize_with_metrics(rows, F.count("*"))
        if row_count <= _get_max_unsliced_rows(rows):
            return materialized, cls(tuple(keys), tuple(order))
        return materialized, cls.measure(materialized, keys, order)

    def without_copies(
        self, rows: DataFrame, version_columns: Sequence[str]
    ) -> DataFrame:
        """Deduplicate the measured rows on the key and order columns, keeping the latest by ``version_columns``.

        Rows are partitioned directly by slice, so calling :meth:`scan` on the result needs no second shuffle.
        They are pre-aggregated, at the cost of that shuffle, only if duplicates alone could overload a slice.
        """
        if self.many_copies:
            return get_latest_per_key(rows, [*self.keys, *self.order], version_columns)
        # Sorting by every column breaks ties and lets both passes of scan() reuse this shuffle.
        tiebreakers = [
            name
            for name in rows.columns
            if name not in (*self.keys, *self.order, *version_columns)
        ]
        sort_key = F.struct(*self.order)
        window = self._slice_window().orderBy(
            *self.order, *version_columns, *tiebreakers
        )
        is_latest = ~F.lead(sort_key).over(window).eqNullSafe(sort_key)
        return (
            self._sliced(rows)
            .withColumn("_is_newest", is_latest)
            .filter("_is_newest")
            .drop("_is_newest")
        )

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if any group is split, because :meth:`scan` then reads it twice."""
        return rows if self.cuts is None else materialize(rows)

    def scan(self, rows: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column to ``rows`` for each window function."""
        window = self._slice_window().orderBy(*self.order)
        windowed = self._sliced(rows).withColumns(
            {name: fn.inside(window) for name, fn in window_fns.items()}
        )
        carry_columns = dict.fromkeys(window_fns, F.lit(None))
        if self.cuts is not None:
            windowed = _join_null_safe(
                windowed,
                self._carried(rows, window_fns),
                [*self.keys, "_slice"],
                "left",
            )
            carry_columns = {name: F.col("_carried")[name] for name in window_fns}
        merged_columns = {
            name: fn.merged(F.col(name), carry_columns[name])
            for name, fn in window_fns.items()
        }
        return windowed.withColumns(merged_columns).drop(
            "_slice", "_slice_hash", "_carried"
        )

    def with_median(
        self, rows: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        """Add each group's exact median of the non-null ``value_column``, and its row count as ``group_rows``."""
        rows = self.reusable(rows)
        sliced = self._sliced(rows)
        window = self._slice_window()
        median = F.median(value_column).over(window)
        group_size = F.count("*").over(window)
        if self.cuts is not None:
            medians = _compute_medians_from_counts(
                self._of_cut_groups(rows), self.keys, value_column
            )
            sliced = _join_null_safe(sliced, medians, self.keys, "left")
            median = F.coalesce("_median", median)
            group_size = F.coalesce("_size", group_size)
        return sliced.withColumns(
            {output_column: median, "group_rows": group_size}
        ).drop("_median", "_size")

    def _slice_keys(self) -> list[str]:
        return list(self.keys) if self.cuts is None else [*self.keys, "_slice"]

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy("_slice_hash", *self._slice_keys())

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a slice by binary search over its group's split points. No-op if already sliced."""
        if "_slice_hash" in rows.columns:
            return rows
        if self.cuts is not None:
            rows = _join_null_safe(rows, self.cuts, self.keys, "left")
            rows = rows.withColumns(
                {"_point": F.struct(*self.order), "_slice": F.lit(0)}
            )
            for power in reversed(range(self.most_cuts.bit_length())):
                candidate_slice = F.col("_slice") + 2**power
                should_advance = F.get("_cuts", candidate_slice - 1) <= F.col("_point")
                # Chaining these steps as plain projections would make planning time exponential.
                rows = with_column_evaluated_once(
                    rows,
                    "_slice",
                    F.when(should_advance, candidate_slice).otherwise(F.col("_slice")),
                )
        return rows.drop("_cuts", "_point").withColumn(
            "_slice_hash", key_hash(self._slice_keys())
        )

    def _of_cut_groups(self, rows: DataFrame) -> DataFrame:
        return _join_null_safe(rows, self.cuts.select(*self.keys), self.keys, "inner")

    def _carried(
        self, rows: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return one row per slice of each split group, with each window function's carry-over value."""
        by_slice = self._sliced(self._of_cut_groups(rows)).groupBy(*self._slice_keys())
        summaries = by_slice.agg(
            *(
                fn.summary(F.struct(*self.order)).alias(name)
                for name, fn in window_fns.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_columns = (
            fn.carried(F.col(name), window).alias(name)
            for name, fn in window_fns.items()
        )
        return summaries.select(
            *self._slice_keys(), F.struct(*carry_columns).alias("_carried")
        )


def apply_window_functions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Materialize ``rows``, split any large groups and apply the window functions."""
    materialized, groups = OrderedGroups.store(rows, keys, order)
    return groups.scan(materialized, **window_fns)


def _compute_medians_from_counts(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the median and row count of a few large groups from their cumulative value counts."""
    value_counts, groups = OrderedGroups.store(
        rows.groupBy(*keys, value_column).agg(F.count("*").alias("copies")),
        keys,
        [value_column],
    )
    cumulative_counts = groups.scan(value_counts, reached=running_sum("copies"))
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("copies").alias("_size"))
    contains_midpoint = F.col("_size").between(
        (F.col("reached") - F.col("copies")) * 2, F.col("reached") * 2
    )
    return materialize(
        _join_null_safe(cumulative_counts, group_sizes, keys, "inner")
        .filter(contains_midpoint)
        .groupBy(*keys, "_size")
        .agg(F.avg(value_column).alias("_median"))
    )
