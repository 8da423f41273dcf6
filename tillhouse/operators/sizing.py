"""Estimate task counts from input size, which Spark gets from file listings without running a job."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Minimum compressed input size that justifies the overhead of a task.
MIN_TASK_BYTES = 128 << 10
# Maximum compressed input size for a task that sorts or hashes all its rows. They expand about 30x in memory.
MAX_HELD_BYTES = 8 << 20

# Approximate ratio of shuffle size to compressed input size.
_SHUFFLE_EXPANSION_FACTOR = 4
# Small writes get one task per _SMALL_FILE_BYTES of input, capped at _SMALL_WRITE_TASKS.
_SMALL_FILE_BYTES = 8 << 10
_SMALL_WRITE_TASKS = 32
# Sampling fraction for skew detection, and the sampled count a key must exceed to be a hot key candidate.
_KEY_SAMPLE, _HARMLESS_COUNT = 0.001, 100
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_SIZE = 2**63 - 1

Reducer = Callable[[DataFrame], DataFrame]


def target_task_bytes(spark: SparkSession) -> int:
    """Return the session's advisory partition size in bytes."""
    return _get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )


def default_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's default shuffle partition count, which is independent of data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(rows: DataFrame) -> float:
    """Return the total stored size of the sources of ``rows``, or infinity if it is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return size if size < _UNKNOWN_SIZE else math.inf


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto broadcast join threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "10m"
    )


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` only projects and filters one source, so rescanning is cheaper than materializing."""
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()


def estimate_task_count(*inputs: DataFrame) -> int:
    """Return enough tasks to use all cores if the input size justifies it, and more if tasks would be too large."""
    spark = inputs[0].sparkSession
    size = sum(map(input_bytes, inputs))
    if size == math.inf:
        return default_shuffle_partitions(spark)
    return max(
        1,
        min(_default_parallelism(spark), size // MIN_TASK_BYTES),
        math.ceil(size / target_task_bytes(spark)),
    )


def estimate_in_memory_task_count(*inputs: DataFrame) -> int:
    """Like ``estimate_task_count``, but bound per-task memory for tasks that hold all their rows in memory."""
    size = sum(map(input_bytes, inputs))
    return max(
        estimate_task_count(*inputs),
        1 if size == math.inf else math.ceil(size / MAX_HELD_BYTES),
    )


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> Column | None:
    """Return a predicate for keys estimated to exceed half an average task's rows, or None if there are none.

    The estimate is based on a sample. It only affects the choice of plan, never the result.
    """
    if input_bytes(rows) <= MIN_TASK_BYTES:
        return None
    key_hash = xxhash64(*keys)
    sample_counts = (
        rows.select(*keys)
        .sample(_KEY_SAMPLE, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    key_counts = dict(
        sample_counts.groupBy(when(col("count") > _HARMLESS_COUNT, col("key")))
        .sum("count")
        .collect()
    )
    rows_per_task = sum(key_counts.values()) / num_tasks
    hot_keys = [
        key
        for key, count in key_counts.items()
        if key is not None and 2 * count > rows_per_task
    ]
    return key_hash.isin(hot_keys) if hot_keys else None


def repartition_and_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    num_tasks: int,
    reduce: Reducer,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Return ``reduce(rows)`` partitioned by ``keys`` into ``num_tasks``. ``reduce`` must group by at least ``keys``.

    The repartition and the aggregation share one shuffle. Only hot keys are aggregated before repartitioning. They are
    detected in ``keyed_like``, which defaults to ``rows``.
    """
    is_hot = hot_key_condition(
        rows if keyed_like is None else keyed_like, keys, num_tasks
    )
    if is_hot is None:
        return reduce(rows.repartition(num_tasks, *keys))
    non_skewed = reduce(rows.filter(~is_hot).repartition(num_tasks, *keys))
    return non_skewed.unionByName(
        reduce(rows.filter(is_hot)).repartition(num_tasks, *keys)
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` across the cores before expensive per-row work, unless the scan already has enough tasks."""
    num_tasks = estimate_task_count(rows)
    return (
        rows.repartition(num_tasks)
        if 1 < num_tasks <= _default_parallelism(rows.sparkSession)
        else rows
    )


def repartition_for_write(
    rows: DataFrame, columns: Sequence[str], is_copy: bool = False
) -> DataFrame:
    """Repartition ``rows`` so that a write partitioned by ``columns`` produces few files per partition.

    Rebalancing splits partitions that are too large for one task. If the whole input fits in one task, it would also
    make that task write every file sequentially, so small writes use several tasks instead. Copies of stored rows
    (``is_copy``) are cheap to inspect first, and skip the shuffle if they are already well clustered.
    """
    spark, size = rows.sparkSession, input_bytes(rows)
    target_parallelism = min(_default_parallelism(spark), _SMALL_WRITE_TASKS)
    if size * _SHUFFLE_EXPANSION_FACTOR <= target_task_bytes(spark):
        return rows.repartition(
            min(target_parallelism, 1 + size // _SMALL_FILE_BYTES), *columns
        )
    if is_copy:
        num_files, num_tasks, num_partitions = _estimate_unshuffled_write(rows, columns)
        # Perfectly sorted input would produce one file per task plus one per partition.
        if (
            num_files <= 2 * (num_tasks + num_partitions)
            and 2 * num_tasks >= target_parallelism
        ):
            return rows
    return rows.hint("rebalance", *columns)


def _estimate_unshuffled_write(rows: DataFrame, columns: Sequence[str]) -> Row:
    """Return the file, task and partition counts for writing ``rows`` without a shuffle."""
    files = rows.select(spark_partition_id().alias("_task"), *columns).distinct()
    return files.agg(
        F.count("*"), count_distinct("_task"), count_distinct(struct(*columns))
    ).first()


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _get_conf_bytes(spark: SparkSession, name: str, default: str) -> int:
    number, unit = re.match(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(name, default).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
