"""Helpers for adding output columns to a DataFrame with arbitrary column names.

An output column replaces an input column of the same name. Intermediate columns never collide with input columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import named, quoted, total
from tallylake.session import materialize_with_metrics

_MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column. The struct is evaluated once, even under a filter."""
    field_names = df.select(struct_col).schema[0].dataType.names
    passthrough_cols = [
        named(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))


def carried(df: DataFrame, output_cols: Sequence[str]) -> Column:
    """Pack the columns not in ``output_cols`` into a passthrough struct named ``row``."""
    return F.struct(
        *(named(name) for name in df.columns if name.lower() not in output_cols)
    ).alias("row")


def filter_by_keys(
    df: DataFrame, key_col: str, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows whose ``key_col`` is in the single-column ``keys_df``.

    The join is null-safe. If ``keys_df`` is small enough, it is broadcast to avoid shuffling ``df``.
    """
    key_bytes = (
        F.zeroifnull(F.octet_length(F.col("key").cast("string"))) + _ROW_OVERHEAD_BYTES
    )
    lookup_df, size_bytes = materialize_with_metrics(
        keys_df.toDF("key"), total(key_bytes)
    )
    join_condition = df[quoted(key_col)].eqNullSafe(lookup_df["key"])
    return df.join(
        F.broadcast(lookup_df) if size_bytes <= _MAX_BROADCAST_BYTES else lookup_df,
        join_condition,
        how,
    )


def deterministic_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(2**53)
