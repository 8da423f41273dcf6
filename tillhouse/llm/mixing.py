"""Weighted source mixing: each source contributes an exact number of words, proportional to its weight."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    first_words,
    unique_column_name,
    text_or_empty,
    word_count,
)
from tillhouse.llm.prefix_sums import with_prefix_sums
from tillhouse.sources.scratch import materialize


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Sources missing from ``weights`` are excluded from the mix."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return array(*(lit(float(weight)) for weight in weights))[
        source_index % len(weights)
    ]


def with_source_targets(
    source_sizes: DataFrame, weight: Column, scale: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to each (``source``, ``source_size``) row.

    A budget of ``scale`` times the total size is allocated by weight. Each source is capped at ``max_epochs`` times its
    own size, and the excess is repeatedly redistributed to the others (water-filling). Sources hit their cap in order
    of size per weight, so the final words per unit of weight is the maximum, over that order, of the remaining words
    divided by the remaining weight.
    """
    if scale < 0 or max_epochs < 0:
        raise ValueError("scale and max_epochs cannot be negative")
    weighted = source_sizes.withColumn("weight", greatest(weight, lit(0.0)))
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    all_sources = Window.partitionBy()
    cap_order = Window.orderBy(try_divide(cap, "weight"), "source")
    remaining_words = F.sum("source_size").over(all_sources) * scale - (
        F.sum(cap).over(cap_order) - cap
    )
    remaining_weight = F.sum("weight").over(all_sources) - (
        F.sum("weight").over(cap_order) - col("weight")
    )
    with_levels = weighted.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(cap, F.max("level").over(all_sources) * col("weight"))
    return with_levels.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``key``.

    A source's budget is its target in whole words, filled with as many full epochs as fit. The last epoch reads the
    documents in order of ``key``, a hash of seed, id and text, and stops exactly at the budget, mid-document if
    necessary. ``taken`` is the word count across all epochs. The text column is never shuffled.

    A null source is treated as its own source. Texts without words contribute nothing. Null ids and duplicate rows are
    handled like any other row. The result depends only on the rows and the seed, not on their partitioning.
    """
    size = word_count(text_or_empty())
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", size.alias("size"), _random_sort_key(seed).alias("key")
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(
        with_source_targets(source_sizes, weight, scale, max_epochs).withColumnRenamed(
            "source", "name"
        )
    )
    prefix_sums = with_prefix_sums(doc_sizes, "size", ["key"], within="source")

    budget = least(
        F.round("target").cast("long"), floor(col("source_size") * max_epochs)
    )
    epoch_size = greatest("source_size", lit(1))
    last_epoch_words = greatest(
        lit(0), least("size", budget % epoch_size - col("size_before"))
    )
    taken = call_function("div", budget, epoch_size) * col("size") + last_epoch_words
    return prefix_sums.join(targets, col("source").eqNullSafe(col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "key"
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix``: emit each row once per epoch that includes it, with the schema of ``docs``.

    In each source, the document where the budget ends is truncated after its last sampled word. Rows without words are
    dropped. The plan is reduced to one cutoff per source, so each row's key is compared with it in place. Duplicate
    rows share a key, so if the budget ends among them, all are truncated equally and their word counts rounded down.
    """
    plan = plan_mix(docs, weight, scale, max_epochs, seed).filter(col("size") > 0)
    allocations = plan.groupBy("source", "key", "size").agg(
        floor(avg("taken")).alias("taken")
    )
    epochs = call_function("div", col("taken"), col("size"))
    stop_position = struct(
        epochs.alias("epochs"), "key", (col("taken") % col("size")).alias("words")
    )
    source_stops = allocations.groupBy("source").agg(
        F.min(stop_position).alias("last"), F.max(epochs).alias("epochs_before")
    )
    cutoff_col = unique_column_name(docs, "cut")
    is_whole_col = unique_column_name(docs, "is_whole")
    cutoffs = materialize(
        source_stops.select(
            struct("source", "last.*", "epochs_before").alias(cutoff_col)
        )
    )

    cutoff = col(cutoff_col)
    key = _random_sort_key(seed)
    num_whole = (
        when(key < cutoff["key"], cutoff["epochs_before"])
        .otherwise(cutoff["epochs"])
        .cast("int")
    )
    num_partial = ((key == cutoff["key"]) & (cutoff["words"] > 0)).cast("int")
    is_whole_flags = concat(
        array_repeat(lit(True), num_whole), array_repeat(lit(False), num_partial)
    )
    text = when(col(is_whole_col), col("text")).otherwise(
        first_words(col("text"), cutoff["words"])
    )
    non_blank_docs = docs.filter(col("text").rlike(r"\S")).join(
        cutoffs, col("source").eqNullSafe(cutoff["source"])
    )
    return (
        non_blank_docs.withColumn(is_whole_col, explode(is_whole_flags))
        .withColumn("text", text)
        .drop(cutoff_col, is_whole_col)
    )


def _random_sort_key(seed: int) -> Column:
    """Return a seeded pseudo-random sort key, equal only for rows with the same id and text."""
    return struct(
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw"), "doc_id"
    )
