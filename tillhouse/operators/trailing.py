"""Trailing-window totals at every month end, without a range join."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, sequence

from tillhouse.functions.dates import month_end_from_index, month_index
from tillhouse.functions.money import from_scaled_units, to_scaled_units, sum_money
from tillhouse.operators.sizing import (
    estimate_in_memory_task_count,
    repartition_and_aggregate,
    default_shuffle_partitions,
)


def trailing_totals(
    events: DataFrame,
    key: str,
    day: str,
    amount: str,
    snapshots: Collection[date],
    window_days: int,
    *,
    weight: str | None = None,
    is_bucketed: bool = False,
) -> DataFrame:
    """Compute trailing-window ``last_day``, ``event_cnt`` and ``amount`` per ``key`` and month-end ``snapshot``.

    Each event contributes to a contiguous range of month ends, and a month's events span at most two or three such
    ranges. Events are pre-aggregated by key and range, which reduces even a hot key to a few rows per month.
    These rows are exploded to their snapshots only after the last shuffle. Its partition count is estimated from the
    input size, because adaptive query execution would ignore the fan-out. If that count exceeds the session's default
    shuffle partitions, the pre-aggregation uses it too, so that no task holds a fixed fraction of all keys.

    ``weight`` names a column with the number of events each row represents. Set ``is_bucketed`` if the input is
    bucketed by ``key``, to reuse that partitioning.
    """
    event_count = F.sum(weight) if weight else count("*")

    def aggregate_by_range(df: DataFrame) -> DataFrame:
        return df.groupBy(
            key,
            month_index(day).alias("_first"),
            (month_index(date_add(day, window_days)) - 1).alias("_last"),
        ).agg(
            F.max(day).alias("last_day"),
            event_count.alias("event_cnt"),
            to_scaled_units(sum_money(amount)).alias("units"),
        )

    if is_bucketed:
        range_totals = aggregate_by_range(events)
    elif (
        num_tasks := estimate_in_memory_task_count(events)
    ) <= default_shuffle_partitions(events.sparkSession):
        range_totals = aggregate_by_range(events).repartition(num_tasks, key)
    else:
        range_totals = repartition_and_aggregate(
            events, [key], num_tasks, aggregate_by_range
        )
    return (
        range_totals.filter(col("_first") <= col("_last"))
        .withColumn("_month", explode(sequence("_first", "_last")))
        .filter(
            col("_month").isin(
                [snapshot.year * 12 + snapshot.month - 1 for snapshot in snapshots]
            )
        )
        .groupBy(key, "_month")
        .agg(
            F.max("last_day").alias("last_day"),
            F.sum("event_cnt").alias("event_cnt"),
            from_scaled_units(F.sum("units")).alias("amount"),
        )
        .select(
            key,
            month_end_from_index(col("_month")).alias("snapshot"),
            "last_day",
            "event_cnt",
            "amount",
        )
    )
