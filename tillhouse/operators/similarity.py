"""Cosine similarity joins on an ``embedding`` column. Spark groups the candidate vectors and NumPy scores them."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    lit,
    md5,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.cells import Grid
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.keyed import latest_per_key
from tillhouse.operators.sizing import ensure_parallelism
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

# With 64-dimensional vectors, this many entries take about 50 MB.
MAX_BROADCAST_ENTRIES = 100_000
_QUERIES_PER_BLOCK = 100_000
_MAX_SCORES_PER_CHUNK = 1 << 20

# Approximate sample size for fitting the grid, and how many of those rows are brute-forced to tune the probe count.
GRID_SAMPLE_ROWS, TRIAL_ROWS = 65_536, 2048
_MIN_CELLS_PROBED = 8

VectorIndex = dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]


def is_valid_embedding(dimensions: int) -> Column:
    """Check that ``embedding`` is a non-zero vector of exactly ``dimensions`` finite values."""
    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    is_complete = (size("embedding") == dimensions) & ~exists(
        "embedding", lambda x: x.isNull()
    )
    return coalesce(is_complete & (max_abs > 0) & (max_abs < math.inf), lit(False))


def find_nearest_entries(
    queries_df: DataFrame,
    entries_df: DataFrame,
    key: str,
    k_by_kind: Mapping[str, int],
    min_score: float = -math.inf,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Find the exact top-k most similar entries of each ``kind`` for every query, with k given by ``k_by_kind``.

    Returns ``key``, ``kind``, ``place``, ``entry_id`` and ``score``. Ties are broken by the lower id. If there are at
    most ``broadcast_entries`` entries, they are broadcast and the queries are not shuffled. Otherwise each block of
    queries is cogrouped with each shard of entries, and the per-shard results are re-ranked.
    """
    queries_df = queries_df.select(key, "embedding")
    entries_df = entries_df.filter(col("kind").isin(list(k_by_kind))).select(
        "entry_id", "kind", "embedding"
    )
    schema = f"`{key}` {dict(queries_df.dtypes)[key]}, kind string, place int, entry_id bigint, score double"
    shard_cnt = math.ceil(entries_df.count() / broadcast_entries)
    if shard_cnt <= 1:
        broadcast_index = queries_df.sparkSession.sparkContext.broadcast(
            _build_index(entries_df.toArrow())
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_index(
                    batch, key, broadcast_index.value, k_by_kind, min_score
                )

        return ensure_parallelism(queries_df).mapInArrow(search_partition, schema)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        result_batches = list(
            _search_index(block, key, _build_index(shard), k_by_kind, min_score)
        )
        return pa.Table.from_batches(result_batches) if result_batches else pa.table({})

    block_cnt = max(1, math.ceil(queries_df.count() / _QUERIES_PER_BLOCK))
    blocks_df = queries_df.select(
        "*",
        _hash_bucket(block_cnt, key).alias("block"),
        _explode_buckets(shard_cnt).alias("shard"),
    )
    shards_df = entries_df.select(
        "*",
        _explode_buckets(block_cnt).alias("block"),
        _hash_bucket(shard_cnt, "embedding").alias("shard"),
    )
    cogrouped = blocks_df.groupBy("block", "shard").cogroup(
        shards_df.groupBy("block", "shard")
    )
    candidates_df = cogrouped.applyInArrow(search_shard, schema)
    rank_window = Window.partitionBy(key, "kind").orderBy(desc("score"), "entry_id")
    max_rank = coalesce(
        *(when(col("kind") == kind, k) for kind, k in k_by_kind.items())
    )
    return candidates_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= max_rank
    )


def find_most_similar_earlier(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    min_score: float,
    recall: float = 0.98,
    cell_size: int = 128,
) -> DataFrame:
    """Find each row's most similar preceding row in ``order``, if one scores at least ``min_score``.

    Returns ``key``, ``earlier`` and ``score``. Duplicate vectors (those with the same direction) match their first
    occurrence without being scored. Distinct vectors use approximate nearest neighbour search: they are partitioned
    into cells of about ``cell_size`` rows, and each scans its few nearest cells in full, so the cost scales with the
    row count. The number of cells to probe is tuned to reach the target ``recall`` against a brute-force search for
    a bounded sample of rows.
    """
    rows = rows.select(*order, "embedding", _direction_fingerprint().alias("_vector"))
    deduplicated_df = materialize(
        rows.groupBy("_vector")
        .agg(
            F.min(struct(*order, "embedding")).alias("first"),
            (count("*") > 1).alias("_is_copied"),
        )
        .select("_vector", "_is_copied", "first.*")
    )
    first_occurrences_df = deduplicated_df.filter("_is_copied").select(
        "_vector", col(key).alias("earlier")
    )
    duplicates_df = join_dimension(
        rows.select(key, "_vector"), first_occurrences_df, "_vector"
    ).filter(col(key) != col("earlier"))

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(pc.invert(tile["_is_member"]))
        candidates = tile.filter(tile["_is_member"])
        return _find_best_earlier_matches(
            queries, candidates, key, order, min_score
        ).select([key, "earlier", "score"])

    distinct_df = deduplicated_df.select(*order, "embedding")
    tiles_df = _assign_tiles(
        with_probe_cells(distinct_df, key, order, min_score, recall, cell_size),
        key,
        part_size=32 * cell_size,
    )
    key_type = dict(rows.dtypes)[key]
    schema = f"`{key}` {key_type}, earlier {key_type}, score double"
    matches_df = tiles_df.groupBy("_cell", "_askers", "_members").applyInArrow(
        search_tile, schema
    )
    return latest_per_key(matches_df, [key], ["score"]).unionByName(
        duplicates_df.select(key, "earlier", lit(1.0).alias("score"))
    )


def with_probe_cells(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    min_score: float,
    recall: float,
    cell_size: int,
) -> DataFrame:
    """Add ``_cells``, the cells each row probes in ``find_most_similar_earlier``, starting with its own cell."""
    row_cnt = rows.count()
    if not row_cnt:
        return rows.withColumn("_cells", array().cast("array<bigint>"))
    sample = (
        rows.filter(_hash_bucket(math.ceil(row_cnt / GRID_SAMPLE_ROWS), key) == 0)
        .toArrow()
        .sort_by(key)
    )
    permutation = np.random.default_rng(0).permutation(len(sample))
    max_scan_fraction = _MIN_CELLS_PROBED * cell_size / row_cnt
    grid = Grid.fit(
        _unit_vectors(sample["embedding"])[permutation],
        _MIN_CELLS_PROBED,
        max_scan_fraction,
    )
    tuning_queries = sample.take(permutation[:TRIAL_ROWS])

    def measure_required_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if matches := _find_best_earlier_matches(
                tuning_queries, pa.Table.from_batches([batch]), key, order, min_score
            ):
                probe_counts = grid.cells_to_reach(
                    _unit_vectors(matches["embedding"]),
                    _unit_vectors(matches["target"]),
                )
                yield from matches.select([key, "score"]).append_column(
                    "reach", [probe_counts]
                ).to_batches()

    tuning_df = rows.mapInArrow(
        measure_required_probes,
        f"`{key}` {dict(rows.dtypes)[key]}, score double, reach bigint",
    )
    required_probes = [
        row.reach for row in latest_per_key(tuning_df, [key], ["score"]).collect()
    ]
    num_probes = max(
        _MIN_CELLS_PROBED,
        int(np.quantile(required_probes or [0], recall, method="higher")),
    )

    @arrow_udf("array<bigint>")
    def find_probe_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(grid.nearest_cells(_unit_vectors(embeddings), num_probes)))

    return materialize(rows.withColumn("_cells", find_probe_cells("embedding")))


def _hash_bucket(num_buckets: Column | int, key: str) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: Column | int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets) - 1))


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = np.asarray(pc.list_flatten(embeddings), dtype=np.float64).reshape(
        len(embeddings), -1
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_index(entries: pa.Table) -> VectorIndex:
    """Map each kind to its sorted entry ids, its distinct unit vectors, and each entry's index into those vectors.

    Matrix multiplication may score identical vectors differently in the last bit. Deduplicating makes them tie exactly.
    """
    entries = entries.sort_by("entry_id")
    entries_by_kind = {
        kind: entries.filter(pc.equal(entries["kind"], kind))
        for kind in pc.unique(entries["kind"]).to_pylist()
    }
    return {
        kind: (
            rows["entry_id"].to_numpy(),
            *np.unique(_unit_vectors(rows["embedding"]), axis=0, return_inverse=True),
        )
        for kind, rows in entries_by_kind.items()
    }


def _search_index(
    queries: pa.Table | pa.RecordBatch,
    key: str,
    index: VectorIndex,
    k_by_kind: Mapping[str, int],
    min_score: float,
) -> Iterator[pa.RecordBatch]:
    for kind, (entry_ids, vectors, vector_indices) in index.items():
        chunk_size = max(1, _MAX_SCORES_PER_CHUNK // len(entry_ids))
        for start in range(0, len(queries), chunk_size):
            chunk = queries.slice(start, chunk_size)
            scores = (_unit_vectors(chunk["embedding"]) @ vectors.T).take(
                vector_indices.ravel(), axis=1
            )
            rows, columns, ranks = _top_k(scores, k_by_kind[kind], min_score)
            match_cols = {
                "place": ranks,
                "entry_id": entry_ids[columns],
                "score": scores[rows, columns],
            }
            yield from pa.table(
                {
                    key: chunk[key].take(rows),
                    "kind": pa.repeat(kind, len(rows)),
                    **match_cols,
                }
            ).to_batches()


def _top_k(
    scores: np.ndarray, k: int, min_score: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and rank of each row's top ``k`` scores. Ties go to the lower column index."""
    kth = -min(k, scores.shape[1])
    rows, columns = np.nonzero(
        scores >= np.maximum(np.partition(scores, kth, axis=1)[:, [kth]], min_score)
    )
    columns = columns[np.lexsort((-scores[rows, columns], rows))]
    ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
    is_top_k = ranks <= k
    return rows[is_top_k], columns[is_top_k], ranks[is_top_k]


def _direction_fingerprint() -> Column:
    """Hash the normalized, quantized embedding. Vectors sharing a hash have cosine similarity 1 to eight decimals."""

    @arrow_udf("binary")
    def quantize_unit_vectors(embeddings: pa.Array) -> pa.Array:
        quantized = np.rint(_unit_vectors(embeddings) * 1e5).astype(np.int32)
        return pa.array([vector.tobytes() for vector in quantized], pa.binary())

    return md5(quantize_unit_vectors("embedding"))


def _assign_tiles(rows: DataFrame, key: str, part_size: int) -> DataFrame:
    """Replicate each row to the tiles (``_cell, _askers, _members``) where it is a query or a candidate.

    A cell is normally a single tile. If it has too many candidates or queries, they are salted into buckets and every
    pair of buckets forms a tile. This bounds the task size for skewed cells without losing any candidate.
    """
    probes_df = rows.select("*", posexplode("_cells").alias("_place", "_cell"))
    is_own_cell = col("_place") == 0
    bucket_counts_df = probes_df.groupBy("_cell").agg(
        ceil(count("*") / part_size).cast("int").alias("_asker_parts"),
        ceil(count_if(is_own_cell) / part_size).cast("int").alias("_member_parts"),
    )
    probes_df = join_dimension(
        probes_df,
        materialize(bucket_counts_df.filter(col("_member_parts") > 0)),
        "_cell",
    )
    base_cols = [*rows.drop("_cells").columns, "_cell"]
    query_buckets = col("_asker_parts")
    candidate_buckets = col("_member_parts")
    queries_df = probes_df.select(
        *base_cols,
        _hash_bucket(query_buckets, key).alias("_askers"),
        _explode_buckets(candidate_buckets).alias("_members"),
    )
    own_cell_df = probes_df.filter(is_own_cell)
    candidates_df = own_cell_df.select(
        *base_cols,
        _explode_buckets(query_buckets).alias("_askers"),
        _hash_bucket(candidate_buckets, key).alias("_members"),
    )
    return queries_df.withColumn("_is_member", lit(False)).unionByName(
        candidates_df.withColumn("_is_member", lit(True))
    )


def _find_best_earlier_matches(
    queries: pa.Table,
    candidates: pa.Table,
    key: str,
    order: Sequence[str],
    min_score: float,
) -> pa.Table:
    """Return each matched query with the key (``earlier``) and embedding (``target``) of its best earlier candidate."""
    sort_keys = [(name, "ascending") for name in order]
    candidates = candidates.sort_by(sort_keys)
    # The sort is stable, so a query sorts before its own copy among the candidates and cannot match itself.
    merged_order = pc.sort_indices(
        pa.concat_tables([queries.select(order), candidates.select(order)]), sort_keys
    ).to_numpy()
    earlier_cnt = np.cumsum(merged_order >= len(queries))[
        np.argsort(merged_order)[: len(queries)]
    ]

    best_indices = np.zeros(len(queries), np.int64)
    best_scores = np.full(len(queries), -np.inf)
    if len(queries) and len(candidates):
        query_vectors = _unit_vectors(queries["embedding"])
        candidate_vectors = _unit_vectors(candidates["embedding"])
        for rows in np.array_split(
            np.arange(len(query_vectors)),
            1 + len(query_vectors) * len(candidate_vectors) // _MAX_SCORES_PER_CHUNK,
        ):
            scores = np.where(
                np.arange(len(candidate_vectors)) < earlier_cnt[rows, None],
                query_vectors[rows] @ candidate_vectors.T,
                -np.inf,
            )
            best_indices[rows], best_scores[rows] = scores.argmax(axis=1), scores.max(
                axis=1
            )
    matched_indices = np.flatnonzero(best_scores >= min_score)
    matched_queries = queries.take(matched_indices)
    best_candidates = candidates.take(best_indices[matched_indices])
    match_cols = {
        "earlier": best_candidates[key],
        "target": best_candidates["embedding"],
        "score": best_scores[matched_indices],
    }
    return pa.table(
        {
            key: matched_queries[key],
            "embedding": matched_queries["embedding"],
            **match_cols,
        }
    )
