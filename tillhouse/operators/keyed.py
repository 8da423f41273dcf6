"""Operators on keyed rows: deduplication, upsert, diff and union."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, struct, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts highest by ``order``.

    Ties are broken by the remaining columns in schema order, and nulls sort lowest. Uses an aggregate rather than
    a window so that each task reduces a key to one row before the shuffle.
    """
    latest_df = df.groupBy(*keys).agg(
        F.max(_version_struct(df.columns, keys, order)).alias("_latest")
    )
    return _unpack_latest(latest_df, df.columns, keys)


def keep_latest(
    stored: DataFrame, incoming_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge two DataFrames, keeping the same row per key as ``latest_per_key``.

    Keys must be unique and non-null on each side. Uses a join, so a side bucketed by the keys is not shuffled.
    """
    version = _version_struct(stored.columns, keys, order)
    joined_df = stored.select(*keys, version.alias("_old")).join(
        incoming_df.select(*keys, version.alias("_new")), list(keys), "full"
    )
    return _unpack_latest(
        joined_df.withColumn("_latest", greatest("_old", "_new")), stored.columns, keys
    )


def upsert_by_key(
    stored: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``stored``, matching keys with null-safe equality."""
    update_keys_df = updates_df.select(*(col(key).alias(f"_{key}") for key in keys))
    return stored.join(
        update_keys_df, _null_safe_join_condition(keys), "left_anti"
    ).unionByName(updates_df)


def diff_by_key(
    stored: DataFrame, refreshed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changed keys, with their non-key columns as ``old`` and ``new`` structs and a ``change_type``.

    Keys must be unique on each side. Comparisons are null-safe.
    """
    values = struct(*(name for name in refreshed_df.columns if name not in keys))
    old_df = stored.select(
        *(col(key).alias(f"_{key}") for key in keys), values.alias("old")
    )
    new_df = refreshed_df.select(*keys, values.alias("new"))
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        new_df.join(old_df, _null_safe_join_condition(keys), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*(coalesce(key, f"_{key}").alias(key) for key in keys), "old", "new")
        .withColumn("change_type", change_type)
    )


def _version_struct(
    columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> Column:
    sort_cols = [
        f"`{name}`" for name in dict.fromkeys([*order, *columns]) if name not in keys
    ]
    return expr(f"struct({', '.join(sort_cols)})")


def _unpack_latest(
    latest_df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return latest_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_latest.`{name}`" for name in columns)
    )


def _null_safe_join_condition(keys: Sequence[str]) -> list[Column]:
    return [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
