"""Skew-tolerant lookup of the previous value in an ordered group, the basis of both ``lag`` and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.sizing import target_task_bytes
from tillhouse.sources.scratch import materialize

_BYTES_PER_ROW = 128


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the most frequent key."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    group_size: int,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value_col`` among the preceding rows with the same keys.

    ``group_size`` is an upper bound on the number of rows per key. If a key may be too large for one task, the rows
    are range-partitioned evenly, and the last value of the preceding partitions is carried forward into each one.
    """
    if group_size * _BYTES_PER_ROW <= target_task_bytes(df.sparkSession):
        return df.withColumn(output_col, _last_non_null_before(value_col, keys, order))

    # Range boundaries are sampled, so materialize the result to give both uses the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    row_struct = struct(
        struct(*keys).alias("keys"),
        struct(*order).alias("order"),
        col(value_col).alias("value"),
    )
    last_values_df = partitioned_df.groupBy("_range").agg(
        F.max(when(col(value_col).isNotNull(), row_struct)).alias("_ending")
    )
    carryover_df = last_values_df.select(
        "_range", _last_non_null_before("_ending", [], ["_range"]).alias("_before")
    )
    carried_value = when(col("_before.keys") == struct(*keys), col("_before.value"))
    return (
        partitioned_df.join(broadcast(carryover_df), "_range")
        .withColumn(
            output_col,
            coalesce(
                _last_non_null_before(value_col, ["_range", *keys], order),
                carried_value,
            ),
        )
        .drop("_range", "_before")
    )


def _last_non_null_before(
    value_col: str, keys: Sequence[str], order: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value_col, ignorenulls=True).over(preceding_window)
