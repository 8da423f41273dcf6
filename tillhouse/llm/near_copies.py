"""Near-duplicate detection with ProbMinHash: signatures, LSH banding, exact verification, connected components.

Two documents are linked if they share an LSH bucket and their probability Jaccard index meets the threshold. Every such
link is reflected in the clusters, regardless of bucket size, without enumerating all pairs in a bucket:

1. Documents with identical shingles are collapsed to one representative.
2. Each bucket member is verified against the bucket's leader (its smallest id). This resolves groups of near-duplicates
   in linear time.
3. In buckets that still span several clusters, a document is pruned if too little of it occurs in other clusters. This
   resolves large groups that only share boilerplate, also in linear time.
4. The remaining candidates are compared in tiles of bounded size, which emit only the links that merge two clusters.

Only texts that share a bucket are shuffled. The id lists that select them grow with the corpus, so their joins are
hinted to use sort-merge rather than broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import slice_by_bytes, text_for_python
from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.components import connected_components
from tillhouse.llm.shingles import (
    ShingleBag,
    lsh_band_buckets,
    probability_jaccard,
    reaches,
    build_shingle_bags,
    find_spanning_edges,
)
from tillhouse.operators.bloom import maybe_among, surely_not_among
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.scratch import materialize

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default banding misses 1 in 17,000 pairs at the threshold.

    ``block_bytes`` is the text size of one side of a tile. It bounds task memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_bytes: int = 1 << 20

    def bags(self, texts: pa.Array | pa.ChunkedArray) -> list[ShingleBag]:
        """Return the weighted shingles of each text."""
        return build_shingle_bags(
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts,
            self.shingle_words,
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per ``doc_id``.

    ``class_id`` is the smallest id in the document's cluster, ``kept`` marks the document with that id, and ``n_rows``
    is the number of input rows with this ``doc_id``.

    Matching ignores case and the type of whitespace. A text shorter than a shingle matches only equal texts, and all
    null, empty and blank texts form one cluster. Rows that share an id count as one document, assigned the lowest
    ``class_id`` of any of its texts. Rows with a null id are ignored. Empty input gives an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_for_python(docs).alias("text")
    ).dropna()
    sketches = materialize(_compute_sketches(texts, config))
    representatives = materialize(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    has_unique_ids = (
        sketches.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        """Drop duplicate rows, which would otherwise each be verified against every duplicate of their candidate."""
        return rows if has_unique_ids else rows.distinct()

    members = materialize(
        _link_to_bucket_leaders(
            deduplicate(
                sketches.join(representatives, ["digest", "doc_id"], "left_semi")
            )
        )
    )
    candidate_ids = materialize(
        members.select(explode(array("doc_id", "leader")).alias("doc_id")).distinct()
    )
    prefiltered_texts = deduplicate(maybe_among(texts, candidate_ids, ["doc_id"]))
    candidate_texts = materialize(
        prefiltered_texts.join(candidate_ids.hint("merge"), "doc_id", "left_semi")
    )

    leader_components = connected_components(
        _links_to_leaders(members, candidate_texts, config)
    )
    clusters = sketches.join(
        representatives.withColumnRenamed("doc_id", "class_id"), "digest"
    ).select("doc_id", "class_id")
    clusters = _relabel_clusters(clusters, leader_components)

    unresolved = materialize(
        _filter_multi_cluster_buckets(
            _relabel_clusters(
                members.withColumn("class_id", col("doc_id")), leader_components
            )
        )
    )
    if not unresolved.isEmpty():
        unresolved_texts = materialize(
            candidate_texts.hint("merge").join(
                unresolved.drop("bucket").distinct(), "doc_id"
            )
        )
        remaining_texts = materialize(
            _filter_by_shared_weight(unresolved_texts, config)
        )
        clusters = _relabel_clusters(
            clusters,
            connected_components(_links_in_tiles(unresolved, remaining_texts, config)),
        )
    min_cluster_id = F.min("class_id")
    return clusters.groupBy("doc_id").agg(
        min_cluster_id.alias("class_id"),
        (min_cluster_id == col("doc_id")).alias("kept"),
        count("*").alias("n_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per cluster, the one with the smallest id. All rows with a null id are kept.

    Each task emits at most one row per id before the shuffle, so a heavily duplicated id does not cause skew.
    """
    duplicates = find_near_duplicates(docs, config).filter(
        ~col("kept") | (col("n_rows") > 1)
    )
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    duplicate_ids = materialize(duplicates.select(col("doc_id").alias(key_col), "kept"))
    keyed = docs.withColumn(key_col, col("doc_id").cast("long"))
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(xxhash64("text"))
    )
    one_per_id = (
        maybe_among(keyed, duplicate_ids, [key_col])
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    retained = one_per_id.join(
        duplicate_ids.filter(~col("kept")).select(key_col).hint("merge"),
        key_col,
        "left_anti",
    )
    return (
        surely_not_among(keyed, duplicate_ids, [key_col])
        .unionByName(retained)
        .drop(key_col)
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle digest and its LSH bucket in every band, in a single pass over all texts."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                bags = config.bags(batch["text"][row_slice])
                buckets = list(lsh_band_buckets(bags, config.bands, config.band_size))
                digests = [bag.digest() for bag in bags]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "digest": digests,
                        "buckets": buckets,
                    }
                )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, digest binary, buckets array<long>"
    )


def _link_to_bucket_leaders(sketches: DataFrame) -> DataFrame:
    """Return (``bucket``, ``doc_id``, ``leader``) for every member except the leader, the bucket's smallest id."""
    members = sketches.select(explode("buckets").alias("bucket"), "doc_id")
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = materialize(
        id_ranges.filter(col("leader") < col("last")).drop("last")
    )
    return (
        maybe_among(members, shared_buckets, ["bucket"])
        .join(shared_buckets, "bucket")
        .filter(col("doc_id") != col("leader"))
    )


def _links_to_leaders(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["first_text"], batch["second_text"]):
                pairs = batch[row_slice]
                encoded_texts = pa.concat_arrays(
                    [pairs["first_text"], pairs["second_text"]]
                ).dictionary_encode()
                bags, pair_indices = config.bags(
                    encoded_texts.dictionary
                ), encoded_texts.indices.to_numpy().reshape(2, -1)
                similarities = np.array(
                    [
                        probability_jaccard(bags[first], bags[second])
                        for first, second in pair_indices.T
                    ]
                )
                yield pairs.select(["first", "second"]).filter(
                    reaches(similarities, config.threshold)
                )

    pairs = members.select(
        col("leader").alias("first"), col("doc_id").alias("second")
    ).distinct()
    for side in ("first", "second"):
        pairs = pairs.join(texts.toDF(side, f"{side}_text").hint("merge"), side)
    return pairs.mapInArrow(verify_pairs, "first long, second long")


def _relabel_clusters(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``class_id`` in ``rows`` with the root of its connected component."""
    joined = rows.join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    return joined.withColumn("class_id", coalesce("root", "class_id")).drop("root")


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("class_id") < F.max("class_id")).alias("is_divided")
    )
    multi_cluster_buckets = prepare_for_skew_join(bucket_flags.filter("is_divided"))
    return members.select("bucket", "doc_id", "class_id").join(
        multi_cluster_buckets, "bucket", "left_semi"
    )


def _filter_by_shared_weight(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep texts that can still be linked. The weight a text shares with other clusters bounds its similarity to them.

    Texts are hash-partitioned by ``lot`` and each partition emits a shingle only once, so even a shingle that occurs in
    every text produces few rows.
    """
    num_partitions = max(
        1,
        math.ceil(
            (texts.agg(F.sum(_text_size_bytes())).first()[0] or 0) / config.block_bytes
        ),
    )
    by_partition = texts.withColumn("lot", _dealt(lit(num_partitions))).groupBy("lot")

    def aggregate_shingles(partition: pa.Table) -> pa.Table:
        bags = config.bags(partition["text"])
        repeated_rows = partition.select(["lot", "class_id"]).take(
            np.repeat(range(len(partition)), [len(bag.shingles) for bag in bags])
        )
        shingle_rows = repeated_rows.append_column(
            "shingle", [np.concatenate([bag.shingles for bag in bags]).view(np.int64)]
        )
        by_shingle = shingle_rows.group_by(["lot", "shingle"], use_threads=False)
        cluster_ranges = by_shingle.aggregate(
            [("class_id", "min"), ("class_id", "max")]
        )
        return cluster_ranges.rename_columns(
            {"class_id_min": "lowest", "class_id_max": "highest"}
        )

    def filter_candidates(partition: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        bags = config.bags(partition["text"])
        shingles, weights = (
            np.concatenate(arrays) for arrays in zip(*bags, strict=True)
        )
        doc_indices = np.repeat(range(len(bags)), [len(bag.shingles) for bag in bags])
        shared_weights = np.bincount(
            doc_indices,
            weights
            * np.isin(shingles.view(np.int64), shared_shingles["shingle"].to_numpy()),
        )
        return partition.select(["doc_id", "text"]).filter(
            reaches(shared_weights, config.threshold)
        )

    partition_shingles = materialize(
        by_partition.applyInArrow(
            aggregate_shingles, "lot long, shingle long, lowest long, highest long"
        )
    )
    shingle_flags = partition_shingles.groupBy("shingle").agg(
        (F.min("lowest") < F.max("highest")).alias("is_shared")
    )
    shared_shingles = partition_shingles.select("lot", "shingle").join(
        prepare_for_skew_join(shingle_flags.filter("is_shared")), "shingle", "left_semi"
    )
    return by_partition.cogroup(shared_shingles.groupBy("lot")).applyInArrow(
        filter_candidates, "doc_id long, text string"
    )


def _links_in_tiles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the links between different clusters within each bucket.

    Each bucket is split into blocks, and a tile is a pair of blocks. The largest cluster gets its own blocks, numbered
    last, which need not be compared with each other. The tile count for a very large cluster with a few unresolved
    neighbours is therefore linear in its size.
    """
    member_sizes = materialize(
        members.join(texts.select("doc_id", _text_size_bytes().alias("size")), "doc_id")
    )
    cluster_sizes = member_sizes.groupBy("bucket", "class_id").agg(
        F.sum("size").alias("size")
    )
    layouts = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("size", "class_id"))["class_id"].alias("main_class"),
        ceil(F.max("size") / config.block_bytes).alias("main_blocks"),
        ceil((F.sum("size") - F.max("size")) / config.block_bytes).alias(
            "other_blocks"
        ),
    )
    is_main = col("class_id") == col("main_class")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block = when(is_main, other_blocks + _dealt(main_blocks)).otherwise(
        _dealt(other_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    assignments = member_sizes.join(
        prepare_for_skew_join(layouts.filter(other_blocks > 0)), "bucket"
    ).select(
        "bucket",
        "doc_id",
        "class_id",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )

    def find_links(tile: pa.Table) -> pa.Table:
        links = find_spanning_edges(
            config.bags(tile["text"]), tile["class_id"].to_numpy(), config.threshold
        )
        first, second = np.array(list(links), np.int64).reshape(-1, 2).T
        return pa.table({"first": first, "second": second})

    tile_keys = {
        "block": least("block", "partner"),
        "partner": greatest("block", "partner"),
    }
    tiles = (
        assignments.withColumns(tile_keys)
        .join(texts.hint("merge"), "doc_id")
        .groupBy("bucket", "block", "partner")
    )
    return tiles.applyInArrow(find_links, "first long, second long")


def _text_size_bytes() -> Column:
    return octet_length("text") + 1


def _dealt(num_partitions: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_partitions)
