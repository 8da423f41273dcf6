"""Distributed prefix sums that avoid sorting the whole table, or any one group, in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.llm.columns import unique_column_name
from tillhouse.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, size_col: str, order: Sequence[str], within: str | None = None
) -> DataFrame:
    """Add ``size_before`` and ``rows_before``: the sum of ``size_col`` and the count of preceding rows in ``order``.

    With ``within``, the sums are computed separately for each value of that column, including null. Rows are
    range-partitioned, so a large group spans many tasks. Each task sums its own rows and adds the totals of the
    preceding partitions. The range boundaries come from sampling, so the partitioned rows are materialized: both steps
    must see the same partitions, even after an executor is lost.

    ``df`` must be read from Parquet. File name and row index break ties, so that rows with equal keys also span many
    tasks, and a retried task sends each of them to the same partition as before.
    """
    partition_col = unique_column_name(df, "part")
    carry_col = unique_column_name(df, "carry")
    group_cols = [within] if within else []
    file_metadata = df.metadataColumn("_metadata")
    with_tiebreaker = df.withColumn(
        partition_col, xxhash64(file_metadata["file_name"], file_metadata["row_index"])
    )
    partitioned = materialize(
        with_tiebreaker.repartitionByRange(
            *group_cols, *order, partition_col
        ).withColumn(partition_col, spark_partition_id())
    )
    group_key = col(within) if within else lit(True)

    partition_totals = partitioned.groupBy(
        group_key.alias("group"), col(partition_col).alias("part")
    ).agg(F.sum(size_col).alias("size"), count("*").alias("rows"))
    preceding_partitions = (
        Window.partitionBy("group")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_sums = (
        F.sum(name).over(preceding_partitions).alias(name) for name in ("size", "rows")
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carries = partition_totals.select(
        struct("group", "part", *preceding_sums).alias(carry_col)
    ).filter(col(carry_col)["rows"] > 0)

    carry = col(carry_col)
    join_condition = (carry["part"] == col(partition_col)) & carry["group"].eqNullSafe(
        group_key
    )
    running_window = (
        Window.partitionBy(partition_col, *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        "size_before": coalesce(carry["size"], lit(0))
        + F.sum(size_col).over(running_window)
        - col(size_col),
        "rows_before": coalesce(carry["rows"], lit(0))
        + count("*").over(running_window)
        - 1,
    }
    return (
        partitioned.join(broadcast(carries), join_condition, "left")
        .withColumns(prefix_sums)
        .drop(partition_col, carry_col)
    )
