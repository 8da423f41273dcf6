"""Skew-aware exact deduplication that avoids shuffling the most frequently duplicated texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
)

from tillhouse.llm.columns import WHITESPACE_CHARS, unique_column_name, text_or_empty
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.sources.scratch import materialize

# Number of counters in the Misra-Gries sketch, which bounds the number of broadcast digests.
DEFAULT_SKETCH_COUNTERS = 4096
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of ``text`` after collapsing each run of whitespace to a single space."""
    return sha2(
        regexp_replace(text, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "), 256
    )


def find_heavy_hitters(
    digests: DataFrame, num_counters: int = DEFAULT_SKETCH_COUNTERS
) -> DataFrame:
    """Return up to ``num_counters`` ``text_sha256`` values, including all with frequency above 8 / ``num_counters``.

    Spark's frequent-items aggregate is a mergeable Misra-Gries sketch: each task keeps a fixed number of counters, and
    when all are in use it decrements them and evicts those that reach zero. Only the sketches are shuffled.
    """
    sketches = digests.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        expr(f"approx_top_k_accumulate(text_sha256, {num_counters:d})").alias("summary")
    )
    # Without a grouping key, a task with no input would emit an empty sketch, which Spark cannot serialize.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(summary, {num_counters:d}) AS summary")
    )
    top_items = expr(f"approx_top_k_estimate(summary, {num_counters:d})")
    return merged.select(explode(top_items["item"]).alias("text_sha256"))


def find_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_SKETCH_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are duplicates if they match after collapsing whitespace, and the smallest id in each group is kept. Heavy
    hitters are approximate, so a second pass over the digests computes their exact counts and ids to keep. These
    groups are broadcast, so their duplicates are resolved map-side. All other digests are grouped by a regular
    shuffle. ``num_counters`` shifts work between the two paths and never changes the result.

    Repeated rows each count towards ``group_size`` and get the same result. A null id is kept only if its group has
    no non-null id. Empty input produces empty output.
    """
    return _build_dedup_decisions(
        *_compute_digests_and_heavy_groups(docs, num_counters)
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_SKETCH_COUNTERS
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per distinct text, even if the retained row is itself repeated.

    Duplicates of heavy hitters are dropped map-side, so their text is never shuffled.
    """
    digests, heavy_groups = _compute_digests_and_heavy_groups(docs, num_counters)
    key_col = unique_column_name(docs, "winner")
    keys_to_keep = (
        _build_dedup_decisions(digests, heavy_groups)
        .filter("kept")
        .select(struct("doc_id", "text_sha256").alias(key_col))
    )
    keyed = docs.withColumn(
        key_col, struct("doc_id", text_digest(text_or_empty()).alias("text_sha256"))
    )
    is_heavy_duplicate = (
        keyed[key_col]["text_sha256"] == heavy_groups["text_sha256"]
    ) & ~heavy_groups["keep_id"].eqNullSafe(keyed["doc_id"])
    retained = keyed.join(heavy_groups, is_heavy_duplicate, "left_anti").join(
        keys_to_keep, key_col, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy("text"))
    return (
        retained.withColumn(key_col, row_number).filter(col(key_col) == 1).drop(key_col)
    )


def _compute_digests_and_heavy_groups(
    docs: DataFrame, num_counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest and the exact duplicate groups of up to ``num_counters`` heavy hitters."""
    digests = materialize(
        docs.select("doc_id", text_digest(text_or_empty()).alias("text_sha256"))
    )
    heavy_rows = digests.join(
        broadcast(find_heavy_hitters(digests, num_counters)), "text_sha256", "left_semi"
    )
    return digests, broadcast(materialize(_find_duplicate_groups(heavy_rows)))


def _build_dedup_decisions(digests: DataFrame, heavy_groups: DataFrame) -> DataFrame:
    heavy_rows = digests.join(heavy_groups, "text_sha256")
    other_rows = digests.join(heavy_groups, "text_sha256", "left_anti")
    combined = heavy_rows.unionByName(
        other_rows.join(
            prepare_for_skew_join(_find_duplicate_groups(other_rows)),
            "text_sha256",
            "left",
        )
    )
    keep_id = coalesce("keep_id", "doc_id")
    return combined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _find_duplicate_groups(digests: DataFrame) -> DataFrame:
    """Return the id to keep and the exact count for every digest that occurs more than once."""
    groups = digests.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return groups.filter(col("group_size") > 1)
