"""Working space in the folder that the cluster shares between executors, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Location

# Spark's default codec, Snappy, barely compresses ids and hashes.
COMPRESSION = "zstd"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits, and return its path."""
    folder = (
        Location(spark, _get_scratch_root(spark))
        / f"tillhouse-{label}-{uuid.uuid4().hex}"
    )
    folder.make_temporary()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. The result survives executor loss and input changes."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(folder)
