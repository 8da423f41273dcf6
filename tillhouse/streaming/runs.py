"""Helpers for running streaming jobs and replaying stored rows through them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.model import Source, TableSpec
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import Table

CHUNK_ID_COLUMN = "chunk_id"

StreamJob = Callable[[DataFrame], DataStreamWriter]


def to_streaming_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of a separate streaming table, whose contents reflect only the streamed rows."""
    return replace(spec, name=f"{spec.name}_streamed")


def to_chunk_partitioned_spec(spec: TableSpec) -> TableSpec:
    """Return a streaming table spec partitioned by chunk ID, so a replayed micro-batch overwrites its own output."""
    return replace(
        to_streaming_spec(spec),
        columns={**spec.columns, CHUNK_ID_COLUMN: "string"},
        key=(),
        unit=CHUNK_ID_COLUMN,
    )


def chunk_writer(
    stream_df: DataFrame, target: Table, apply_chunk: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch (chunk) to ``apply_chunk``.

    The last micro-batch may be replayed, so ``apply_chunk`` must be idempotent. Micro-batch IDs are only meaningful
    with the checkpoint that issued them, so the checkpoint is stored next to ``target``.
    """
    return stream_df.writeStream.foreachBatch(apply_chunk).option(
        "checkpointLocation", f"{target.location.path}_progress"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill_via_stream(
    df: DataFrame, job: StreamJob, together: Sequence[Column | str], num_chunks: int = 3
) -> None:
    """Backfill ``df`` through a streaming job in ``num_chunks`` unordered partitions, restarting the query for each.

    Rows are hash-partitioned on the ``together`` columns, so rows with equal values arrive in the same partition.
    """
    spark = df.sparkSession
    staging_dir = Location(spark, scratch_folder(spark, "waiting"))
    input_dir = Location(spark, scratch_folder(spark, "inbox"))
    partitioned_df = df.withColumn("part", pmod(xxhash64(*together), lit(num_chunks)))
    partitioned_df.write.mode("append").partitionBy("part").parquet(staging_dir.path)
    writer = job(
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir.path)
    )
    for name in staging_dir.names():
        (staging_dir / name).move_to(input_dir / name)
        run_available_now(writer)


def land_csv_in_chunks(
    records_df: DataFrame, source: Source, num_chunks: int = 3
) -> Iterator[RawArea]:
    """Land text records as CSV files in a new raw area, in chunks of load dates, and yield the area after each."""
    spark = records_df.sparkSession
    staging_area = RawArea(spark, scratch_folder(spark, "waiting"))
    landing_area = RawArea(spark, scratch_folder(spark, "inbox"), multiline=True)
    staging_area.export(source, records_df)
    names = sorted(staging_area.folder(source).names())
    for chunk_index in range(min(num_chunks, len(names))):
        for name in names[chunk_index::num_chunks]:
            (staging_area.folder(source) / name).move_to(
                landing_area.folder(source) / name
            )
        yield landing_area
