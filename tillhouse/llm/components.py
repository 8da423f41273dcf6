"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given ``first``-``second`` edges.

    Roots are omitted from the output. The edge count never grows, and no step collects an adjacency list. Each
    iteration is materialized to truncate the lineage. Even a path graph needs only a logarithmic number of iterations.
    """
    endpoints = greatest("first", "second").alias("node"), least(
        "first", "second"
    ).alias("root")
    edges = materialize(
        pairs.select(*endpoints).filter(col("node") != col("root")).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, i.e. each node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return degrees.filter((col("is_larger") == 1) & (col("degree") > 1)).isEmpty()
