"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard of the vectors.

Input DataFrames have the columns ``vec_id`` and ``embedding``. A row is ignored if its id is null, or its vector is
null, empty, zero, or has a null or non-finite component. Only vectors of equal dimension are compared. Rows that share
an id are deduplicated to the lexicographically smallest embedding.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.vantage_tree import Points, NearestNeighbourSearch, build_tree
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

# Approximate number of rows per shard and per query block. A task holds one of each in memory.
TASK_ROWS = 16_384
LEAF_ROWS = 128
DEFAULT_RELAXATION = 3.0


@dataclass(frozen=True)
class TreeIndex:
    """A sharded vantage-point tree index.

    Each row holds a vector, its shard, its position in that shard's tree, and the radius of the node that starts there.
    """

    rows: DataFrame
    shards: int


def build_index(
    vectors: DataFrame, shard_rows: int = TASK_ROWS, leaf_rows: int = LEAF_ROWS
) -> TreeIndex:
    """Build and materialize one tree per shard. Sharding is by id hash, so duplicate vectors do not cause skew."""
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        order, radii = build_tree(_to_points(shard), leaf_rows)
        return (
            shard.take(order)
            .append_column("position", [np.arange(len(order))])
            .append_column("radius", [radii])
        )

    sharded = valid_vectors.withColumn("shard", _dealt(num_shards)).repartition("shard")
    deduplicated = _deduplicate_by_id(sharded, "shard")
    schema = deduplicated.withColumns(
        {"position": lit(0).cast("long"), "radius": lit(0.0)}
    ).schema
    return TreeIndex(
        materialize(
            deduplicated.groupBy("shard", "dimension").applyInArrow(
                build_shard_tree, schema
            )
        ),
        num_shards,
    )


def nearest_neighbours(
    index: TreeIndex,
    queries: DataFrame,
    count: int,
    relaxation: float = DEFAULT_RELAXATION,
    block_rows: int = TASK_ROWS,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each query, excluding the query itself.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine similarity as ``score``.

    With ``relaxation`` 1 the search is exact. Higher values prune more, and the neighbour at each rank is then at most
    ``relaxation`` times as far as the true one. Ties are broken by the smaller id. A query with fewer than ``count``
    candidates returns them all, and one with none returns no rows. Every query block is cogrouped with every shard;
    neither side is broadcast or collected.
    """
    if count < 1 or relaxation < 1:
        raise ValueError("count and relaxation must be at least 1")
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(tree) and len(query_block)):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        tree = tree.sort_by("position")
        query_points = _to_points(query_block)
        result = NearestNeighbourSearch(
            _to_points(tree), tree["radius"].to_numpy(), query_points, count, relaxation
        )
        query_idx, rank_idx = np.nonzero(np.isfinite(result.scores))
        return pa.table(
            {
                "query_id": query_points.ids[query_idx],
                "vec_id": result.ids[query_idx, rank_idx],
                "score": result.scores[query_idx, rank_idx],
            }
        )

    cogroup_keys = ("shard", "block", "dimension")
    trees = index.rows.withColumn("block", _explode_range(num_blocks)).groupBy(
        *cogroup_keys
    )
    query_blocks = (
        _deduplicate_by_id(_filter_valid_vectors(queries))
        .withColumn("block", _dealt(num_blocks))
        .withColumn("shard", _explode_range(index.shards))
    )
    candidates = trees.cogroup(query_blocks.groupBy(*cogroup_keys)).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty.

    Use this to tune the relaxation.
    """
    num_missed = exact.join(approximate, ["query_id", "vec_id"], "left_anti").count()
    return 1 - num_missed / max(1, exact.count())


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    is_valid = (
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(vectors: DataFrame, *keys: str) -> DataFrame:
    deduplicated = vectors.groupBy(*keys, "vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimension", size("embedding"))


def _dealt(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_range(stop: int) -> Column:
    return explode(sequence(lit(0), lit(stop - 1)))


def _to_points(table: pa.Table) -> Points:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return Points.of(table["vec_id"].to_numpy(), components.reshape(len(table), -1))
