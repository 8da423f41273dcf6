"""Customer transitions between RFM segments, and a Markov chain projection of segment sizes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    element_at,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillhouse.functions.attributes import RFM_SEGMENTS
from tillhouse.functions.dates import date_array
from tillhouse.session import create_local_dataframe

NEW, GONE = "New", "Gone"
STATES = (*RFM_SEGMENTS, GONE)


def transitions(rfm: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Count customers per segment transition between consecutive snapshots.

    ``snapshots`` must list the snapshot dates of ``rfm`` in ascending order.
    """
    snapshot_month = element_at(date_array(snapshots), col("snapshot_no")).alias(
        "snapshot_month"
    )
    transition_counts = _get_transitions(rfm, snapshots).filter(col("snapshot_no") > 1)
    return transition_counts.select(
        snapshot_month, "from_segment", "to_segment", "customer_cnt"
    )


def projection(rfm: DataFrame, snapshots: Sequence[date], steps: int = 12) -> DataFrame:
    """Project the expected number of current customers in each state per month, using a Markov chain.

    Transitions are aggregated in Spark; only the counts for the 5x5 transition matrix are collected to the driver.
    """
    latest_snapshot_cnt = when(
        col("snapshot_no") == len(snapshots), col("customer_cnt")
    ).otherwise(0)
    observed = (
        _get_transitions(rfm, snapshots)
        .groupBy("from_segment", "to_segment")
        .agg(F.sum("customer_cnt"), F.sum(latest_snapshot_cnt))
    )
    counts = np.zeros((len(STATES), len(STATES)))
    initial_counts = np.zeros(len(STATES))
    for from_segment, to_segment, total_cnt, latest_cnt in observed.collect():
        if from_segment != NEW:
            counts[STATES.index(from_segment), STATES.index(to_segment)] = total_cnt
        if to_segment != GONE:
            initial_counts[STATES.index(to_segment)] += latest_cnt
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    rows = [
        (step, state, float(expected_cnt))
        for step in range(steps + 1 if snapshots else 0)
        for state, expected_cnt in zip(
            STATES,
            initial_counts @ np.linalg.matrix_power(transition_matrix, step),
            strict=True,
        )
    ]
    return create_local_dataframe(
        rfm.sparkSession, rows, "step_no int, state string, expected_customers double"
    )


def _get_transitions(rfm: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Count segment transitions per snapshot number.

    Each mart row yields a transition into its segment, plus one to ``GONE`` if the next snapshot lacks the customer.
    """
    snapshot_no = col("snapshot_no")
    segment = col("rfm_segment")
    customer_window = Window.partitionBy("customer_id").orderBy(snapshot_no)
    from_segment = when(
        lag(snapshot_no).over(customer_window) == snapshot_no - 1,
        lag(segment).over(customer_window),
    ).otherwise(NEW)
    is_exiting = ~lead(snapshot_no).over(customer_window).eqNullSafe(
        snapshot_no + 1
    ) & (snapshot_no < len(snapshots))
    entry_transition = struct(
        snapshot_no, col("from_segment"), segment.alias("to_segment")
    )
    exit_transition = struct(
        (snapshot_no + 1).alias("snapshot_no"),
        segment.alias("from_segment"),
        lit(GONE).alias("to_segment"),
    )
    return (
        rfm.dropna(subset="customer_id")
        .withColumn(
            "snapshot_no",
            array_position(date_array(snapshots), col("snapshot_month")).cast("int"),
        )
        .select(
            snapshot_no,
            segment,
            from_segment.alias("from_segment"),
            is_exiting.alias("leaves"),
        )
        .groupBy(snapshot_no, segment, "from_segment", "leaves")
        .count()
        .select(
            inline(
                array_compact(
                    array(entry_transition, when(col("leaves"), exit_transition))
                )
            ),
            "count",
        )
        .groupBy("snapshot_no", "from_segment", "to_segment")
        .agg(F.sum("count").alias("customer_cnt"))
    )
