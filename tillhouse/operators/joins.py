"""Joins between a large, skewed table and a dimension that is usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length
from pyspark.sql.types import BooleanType, DateType, NumericType

from tillhouse.operators.sizing import is_auto_broadcastable, is_plain_scan
from tillhouse.sources.scratch import materialize

# Session config key for the maximum measured size, in uncompressed bytes, at which a join side is broadcast.
BROADCAST_LIMIT_KEY = "spark.tillhouse.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT_BYTES = 64 << 20


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of ``df`` in bytes. Triggers a Spark job."""
    fixed_width_types = (BooleanType, DateType, NumericType)
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    concatenated = concat_ws(
        "", *(col(name).cast("string") for name in variable_width_cols)
    )
    return (
        df.agg(F.sum(octet_length(concatenated) + 8 * (len(df.columns) + 1))).first()[0]
        or 0
    )


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare an aggregated join side so that adaptive query execution (AQE) can split the other side's hot keys.

    Skew join optimization applies only if both sides read directly from the join's own shuffle. The rebalance hint
    prevents Spark from reusing the existing partitioning of ``df``.
    """
    return df.hint("rebalance")


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a dimension, tolerating skew in the join keys.

    A dimension too large to broadcast is shuffled, and AQE splits the hot keys of ``df``.
    """
    return df.join(
        _prepare_join_side(dimension_df), on if isinstance(on, str) else list(on), how
    )


def _prepare_join_side(dimension_df: DataFrame) -> DataFrame:
    """Choose the join strategy. A derived dimension is materialized before measuring so it is computed only once."""
    if is_auto_broadcastable(dimension_df):
        return dimension_df
    limit_bytes = int(
        dimension_df.sparkSession.conf.get(
            BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT_BYTES)
        )
    )
    if limit_bytes <= 0:
        return prepare_for_skew_join(dimension_df)
    materialized_df = (
        dimension_df if is_plain_scan(dimension_df) else materialize(dimension_df)
    )
    return (
        broadcast(materialized_df)
        if measure_size_bytes(materialized_df) <= limit_bytes
        else materialized_df.hint("merge")
    )
