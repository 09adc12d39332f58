"""Aggregations and joins by key that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallylake.functions.columns import to_sql_args, quoted

_KEY_HASH = "_key_hash"
_KEY_SALT = "_key_part"


def key_hash(keys: Iterable[str]) -> Column:
    """Hash a composite key for use as the leading sort column.

    Spark sorts compare a prefix of the first column before comparing full rows. Our keys start with
    the tenant, which has low cardinality; the hash lets the prefix resolve almost every comparison.
    """
    return F.expr(f"xxhash64({to_sql_args(keys)})")


def repartition_evenly(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance rows before a sort by key into partitions of about the advisory size, regardless of input size.

    Rows with the same key are co-located, but a hot key is split across tasks. This requires adaptive query
    execution (AQE), so the input is returned unchanged if it is streaming or AQE is disabled.
    """
    if (
        df.isStreaming
        or df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true"
    ):
        return df
    # Spark won't split partitions when a downstream operator relies on the partitioning, so use a temporary column.
    return (
        df.withColumn(_KEY_SALT, F.expr(f"hash({to_sql_args(keys)})"))
        .hint("rebalance", _KEY_SALT)
        .drop(_KEY_SALT)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values. Nulls sort lowest.

    The aggregation sorts all rows in each task, and a compressed file split is far larger in memory than on disk.
    The input therefore goes through :func:`repartition_evenly`; each partition then reduces a hot key to one row.
    ``aggregates`` are computed over all rows of the key in the same pass. Supports streaming DataFrames.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    rebalanced_df = repartition_evenly(df, keys)
    aggregated_df = rebalanced_df.groupBy(
        key_hash(keys).alias(_KEY_HASH), *map(quoted, keys)
    ).agg(
        F.expr(f"max(struct({to_sql_args(sort_cols)})) AS _newest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    select_exprs = (
        quoted(name) if name in keys else f"_newest.{quoted(name)}"
        for name in df.columns
    )
    return aggregated_df.selectExpr(*select_exprs, *aggregates)


def latest_value_where(
    condition: Column, order: Sequence[str], value_col: str
) -> Column:
    """Build an aggregate that returns ``value_col`` from the latest row matching ``condition``."""
    return F.max(F.when(condition, F.struct(*order, value_col)))[value_col]


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not the case
    for a side just grouped by ``keys``. Adding the key hash to the join keys forces a separate shuffle
    on each side. A side that is small enough is still broadcast instead.
    """
    hash_col = key_hash(keys)
    joined = left.withColumn(_KEY_HASH, hash_col).join(
        right.withColumn(_KEY_HASH, hash_col), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "row_rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n_with_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    size_col: str,
) -> DataFrame:
    """Apply :func:`top_n_per_group` and add each group's total row count as ``size_col``. Scans ``df`` twice."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias(size_col))
    return top_n_per_group(df, keys, order, n).join(group_sizes, list(keys))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a projected expression into every filter on it, but does not inline generator output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
