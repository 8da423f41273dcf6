"""Split a corpus into contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    call_function,
    col,
    collect_list,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    spark_partition_id,
    struct,
)

from tillhouse.llm.columns import unique_column_name, text_or_empty
from tillhouse.llm.prefix_sums import with_prefix_sums
from tillhouse.sources.scratch import materialize

_SORT_COLUMNS = ("doc_id", "size", "text_crc32")


def plan_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Assign rows to shards, returning ``doc_id``, ``size``, ``text_crc32``, ``byte_offset``, ``shard`` and ``slot``.

    A document's size is its UTF-8 length plus one separator byte. The corpus is ordered by ``doc_id`` and split into
    equal byte ranges, and each document goes to the range containing its midpoint. A shard's size therefore differs
    from the mean by at most the size of the largest document. Slots are zero-based per shard. No text is shuffled.

    Null ids sort first, ties on id are broken by size and checksum, and each duplicate row gets its own slot. A shard
    is empty if a larger document spans its whole range. Empty input produces an empty plan.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = materialize(docs.select(_sort_key().alias("key")).select("key.*"))
    total_bytes = sort_keys.agg(F.sum("size")).first()[0] or 1
    twice_midpoint = (2 * col("size_before") + col("size")).cast("decimal(20,0)")
    shard = call_function(
        "div", twice_midpoint * num_shards, lit(2 * total_bytes)
    ).cast("int")
    return _with_shard_positions(
        with_prefix_sums(sort_keys, "size", _SORT_COLUMNS).withColumn("shard", shard)
    )


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> None:
    """Write the documents to a new ``folder`` as sorted Parquet, partitioned as ``shard=<n>`` per ``plan_shards``.

    Shards are contiguous, so each row can be assigned from the shard boundaries alone and is shuffled only once. Each
    shard is written by multiple tasks. Only duplicate rows that span a boundary need an extra shuffle, to number them.
    """
    boundaries = materialize(_find_shard_boundaries(plan_shards(docs, num_shards)))
    keyed = docs.select(
        struct("*").alias("row"),
        _sort_key().alias("key"),
        lit(0).cast("long").alias("copy"),
    )
    split_keys = broadcast(boundaries.filter(col("copy") > 0).select("key"))
    if not split_keys.isEmpty():
        duplicates = materialize(
            keyed.join(split_keys, "key", "left_semi").withColumn(
                "size", col("key.size")
            )
        )
        indexed = with_prefix_sums(duplicates, "size", ["size"], within="key").select(
            "key", "row", "rows_before"
        )
        keyed = keyed.join(split_keys, "key", "left_anti").unionByName(
            indexed.withColumnRenamed("rows_before", "copy")
        )

    bounds = boundaries.agg(
        collect_list(struct(struct("key", "copy").alias("place"), "shard"))
    ).scalar()
    shard = array_max(
        F.filter("cuts", lambda bound: bound["place"] <= struct("key", "copy"))
    )["shard"]
    key = unique_column_name(docs, "key")
    assigned = keyed.withColumn("cuts", bounds).withColumn(
        "row", col("row").withField("shard", shard)
    )
    partitioned = assigned.select("row.*", col("key").alias(key)).repartitionByRange(
        col(key), spark_partition_id()
    )
    partitioned.sortWithinPartitions("shard", key).drop(key).write.parquet(
        folder, partitionBy="shard"
    )


def read_shard_positions(
    spark: SparkSession, folder: str, id_type: str = "bigint"
) -> DataFrame:
    """Recompute the ``plan_shards`` columns from the texts and row order in the files written by ``write_shards``."""
    docs = spark.read.schema(f"doc_id {id_type}, text string, shard int").parquet(
        folder
    )
    metadata = docs.metadataColumn("_metadata")
    position_cols = {
        "task": regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).cast("int"),
        "file": regexp_extract(metadata["file_name"], r"[.-]c(\d+)\.", 1).cast("int"),
        "row": metadata["row_index"],
    }
    sort_keys = docs.withColumns({"key": _sort_key(), **position_cols}).select(
        "key.*", "shard", *position_cols
    )
    return _with_shard_positions(
        with_prefix_sums(materialize(sort_keys), "size", ["shard", *position_cols])
    )


def _with_shard_positions(df: DataFrame) -> DataFrame:
    """Derive ``byte_offset`` and ``slot`` for rows that already have ``shard`` and prefix sum columns."""
    materialized = materialize(df)
    shard_starts = materialized.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = col("rows_before") - col("first_row")
    return materialized.join(broadcast(shard_starts), "shard").select(
        *_SORT_COLUMNS,
        col("size_before").alias("byte_offset"),
        "shard",
        slot.alias("slot"),
    )


def _find_shard_boundaries(plan: DataFrame) -> DataFrame:
    """Return each ``shard`` with its first row's ``key`` and that row's zero-based index among duplicates, ``copy``."""
    keyed = plan.withColumn("key", struct(*_SORT_COLUMNS))
    first_rows = keyed.filter(col("slot") == 0)
    duplicates = keyed.join(broadcast(first_rows.select("key")), "key", "left_semi")
    min_offsets = duplicates.groupBy("key").agg(F.min("byte_offset").alias("origin"))
    duplicate_index = call_function(
        "div", col("byte_offset") - col("origin"), col("size")
    )
    return first_rows.join(broadcast(min_offsets), "key").select(
        "shard", "key", duplicate_index.alias("copy")
    )


def _sort_key() -> Column:
    size = octet_length(text_or_empty()).cast("long") + 1
    return struct(
        "doc_id",
        size.alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
