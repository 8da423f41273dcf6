"""Test prefix sums against a sequential reference, and their partitioning under skew."""

from itertools import accumulate

from pyspark.sql.functions import col, lit, when

from tests.support import settings
from tillhouse.llm.prefix_sums import with_prefix_sums
from tillhouse.session import create_local_dataframe
from tillhouse.sources.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_prefix_sums_are_computed_per_group(spark):
    rows = [(("hot", "hot", None, "rare")[key % 4], key, key % 7) for key in range(400)]
    input_df = materialize(
        create_local_dataframe(
            spark, rows, "source string, key long, size long"
        ).repartition(3)
    )
    with settings(spark, NO_COALESCE_CONF):
        result = (
            with_prefix_sums(input_df, "size", ["key"], within="source")
            .orderBy("key")
            .collect()
        )
    for source in ("hot", None, "rare"):
        sizes = [size for name, _, size in rows if name == source]
        actual = [
            (row.rows_before, row.size_before) for row in result if row.source == source
        ]
        assert actual == list(enumerate(accumulate(sizes[:-1], initial=0)))


def test_skewed_key_is_split_across_range_partitions(spark):
    key = when(col("id") % 4 > 0, 2001).otherwise(col("id"))
    input_df = materialize(
        spark.range(4000, numPartitions=5).select(
            key.alias("key"), lit(3).alias("size")
        )
    )
    with settings(spark, NO_COALESCE_CONF):
        result = with_prefix_sums(input_df, "size", ["key"])
    assert result.columns == ["key", "size", "size_before", "rows_before"]
    assert [row[2:] for row in sorted(result.collect())] == [
        (3 * i, i) for i in range(4000)
    ]
    assert (
        max(
            spark.read.parquet(partition_file).count()
            for partition_file in result.inputFiles()
        )
        < 1000
    )
