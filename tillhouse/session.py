"""SparkSession configuration and shared job utilities."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Settings that the sales query plans rely on. Applied to externally created sessions unless already set.
PLAN_SETTINGS = {
    # Sales data expands about 30x in memory, so sorting or hashing Spark's default 128 MB partitions would spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    # The totals are bucketed by customer but joined on customer and article. Allow that join without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

SETTINGS = {
    **PLAN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load runs many similar jobs in one session, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site adds several JVM calls to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's settings. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_plan_settings(spark: SparkSession) -> None:
    """Apply ``PLAN_SETTINGS`` to the session without overriding explicitly configured values."""
    for key, value in PLAN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameter or report rows that has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, wait for all to finish, and return their results in order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
