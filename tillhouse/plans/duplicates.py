"""Duplicate detection checks. They report duplicates without removing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.money import sum_money, sum_money_or_zero
from tillhouse.model import SOURCES, Source
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.keyed import union_by_name
from tillhouse.operators.sizing import (
    MAX_HELD_BYTES,
    estimate_in_memory_task_count,
    hot_key_condition,
    input_bytes,
)
from tillhouse.plans.star import BronzeStore
from tillhouse.session import create_local_dataframe
from tillhouse.sources.scratch import materialize

SALES_GRAIN = ("sale_date", "customer_id", "article_id", "sales_channel_id")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``keys`` with their ``row_cnt``. Nulls are treated as equal."""
    return df.groupBy(*keys).agg(count("*").alias("row_cnt")).filter(col("row_cnt") > 1)


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with duplicate ``keys``. Large inputs are pre-filtered to reduce the shuffle."""
    return (
        _filter_candidate_groups(df, keys, count("*") > 1)
        if input_bytes(df) > MAX_HELD_BYTES
        else df
    )


def repeated_dimension_keys(store: BronzeStore) -> DataFrame:
    """Return the article and customer keys duplicated within a batch, and whether the duplicates conflict."""
    return union_by_name(
        _find_duplicate_versions(store.bronze(source), source)
        for source in SOURCES
        if source.key
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return the duplicate ``SALES_GRAIN`` keys with their row count and distinct batch and price counts."""
    grain = list(SALES_GRAIN)
    candidates = _filter_candidate_groups(sales, grain, count("*") > 1)
    num_tasks = estimate_in_memory_task_count(sales)
    if hot_key_condition(sales, grain, num_tasks) is None:
        # Repartition up front so that both aggregations below share one shuffle.
        candidates = candidates.repartition(num_tasks, *grain)
    return (
        candidates.groupBy(*grain, "price")
        .agg(count("*").alias("line_cnt"), collect_set("batch_id").alias("batches"))
        .groupBy(*grain)
        .agg(
            F.sum("line_cnt").alias("row_cnt"),
            size(array_distinct(flatten(collect_set("batches"))))
            .cast("bigint")
            .alias("batch_cnt"),
            count("price").alias("price_cnt"),
        )
        .filter(col("row_cnt") > 1)
    )


def double_loaded(sales: DataFrame) -> DataFrame:
    """Return the pairs of batches that contain the same purchase lines, with the double-counted revenue.

    To avoid a self-join, each line gets a signature: its row count in each batch that contains it. Lines are
    aggregated by signature, and only these few aggregates are exploded into batch pairs.
    """
    line_key = [*SALES_GRAIN, "price"]
    numbered_batches = [
        (batch_no, *batch)
        for batch_no, batch in enumerate(
            sorted(sales.groupBy("batch_id").count().collect())
        )
    ]
    batches = create_local_dataframe(
        sales.sparkSession,
        numbered_batches,
        "batch_no int, batch_id string, size bigint",
    )
    signatures = (
        _filter_candidate_groups(
            join_dimension(sales, batches, "batch_id"),
            line_key,
            F.min("batch_no") < F.max("batch_no"),
        )
        .groupBy(*line_key, "batch_id", "size")
        .agg(count("*").alias("copies"))
        .groupBy(*line_key)
        .agg(
            sort_array(collect_list(struct("batch_id", "size", "copies"))).alias(
                "signature"
            )
        )
        .groupBy("signature")
        .agg(count("*").alias("line_cnt"), sum_money("price").alias("revenue"))
    )
    overlap_count = least("a.copies", "b.copies")
    shared_lines = F.sum(overlap_count * col("line_cnt"))
    return (
        signatures.select("*", posexplode("signature").alias("place", "a"))
        .withColumn(
            "b", explode(F.slice("signature", col("place") + 2, size("signature")))
        )
        .groupBy(col("a.batch_id").alias("batch_a"), col("b.batch_id").alias("batch_b"))
        .agg(
            shared_lines.alias("shared_lines"),
            sum_money_or_zero(overlap_count * col("revenue")).alias("shared_revenue"),
            (shared_lines / F.min(least("a.size", "b.size"))).alias("overlap_share"),
        )
    )


def _find_duplicate_versions(history: DataFrame, source: Source) -> DataFrame:
    return (
        find_duplicate_candidates(
            history.filter(col(source.key).isNotNull()), ["batch_id", source.key]
        )
        .groupBy("batch_id", *source.columns)
        .count()
        .groupBy(
            lit(source.name).alias("source"),
            "batch_id",
            col(source.key).cast("string").alias("key_value"),
        )
        .agg(F.sum("count").alias("row_cnt"), count("*").alias("variant_cnt"))
        .filter(col("row_cnt") > 1)
        .withColumn("is_conflict", col("variant_cnt") > 1)
    )


def _filter_candidate_groups(
    df: DataFrame, keys: Sequence[str], agg_condition: Column
) -> DataFrame:
    """Return the rows of groups that satisfy ``agg_condition``, plus rare false positives.

    Most groups do not match, so grouping uses an 8-byte hash to avoid shuffling the full keys.
    A hash collision merges two groups, so the condition must hold for the merged group if it holds for either one.
    """
    hashed = df.withColumn("_group", xxhash64(*keys))
    candidate_hashes = (
        hashed.groupBy("_group")
        .agg(agg_condition.alias("is_suspect"))
        .filter("is_suspect")
        .select("_group")
    )
    return join_dimension(
        hashed, materialize(candidate_hashes), "_group", "left_semi"
    ).drop("_group")
