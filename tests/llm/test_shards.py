"""Test shard assignment against a sequential running-sum reference."""

import zlib
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings
from tillhouse.llm import queries
from tillhouse.llm.shards import plan_shards, read_shard_positions, write_shards


def reference_shard_plan(rows: list[tuple], num_shards: int) -> list[tuple]:
    keys = [
        (doc_id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
        for doc_id, text in rows
    ]
    total_bytes = sum(key[1] for key in keys)
    offset = 0
    shard_row_counts = Counter()
    plan = []
    for key in sorted(keys, key=lambda key: (key[0] is not None, key[0] or 0, key[1:])):
        shard = (2 * offset + key[1]) * num_shards // (2 * total_bytes)
        plan.append((*key, offset, shard, shard_row_counts[shard]))
        offset += key[1]
        shard_row_counts[shard] += 1
    return plan


def test_shard_sizes_are_balanced_on_sample(spark, data_root):
    rows = queries.byte_shards(spark, str(data_root / "sf0.01")).collect()
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert all(
        abs(size - sum(sizes) / 8) <= max(row.size for row in rows) for size in sizes
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}


def test_plan_and_written_shards_match_reference_across_range_partitions(
    spark, tmp_path
):
    rows = [(n * 7919 % 1000 - 500, generate_text(n, n % 37)) for n in range(300)]
    rows += [(None, "a"), (None, None), (3, "é"), (3, "é")]
    docs = with_conflicting_columns(documents(spark, rows))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(plan_shards(docs, 5).collect(), reference_shard_plan(rows, 5))
        write_shards(docs, str(tmp_path / "shards"), 5)
    assert_conflicting_columns_preserved(
        written := spark.read.parquet(str(tmp_path / "shards")).collect()
    )
    assert_same_rows(
        [(row.doc_id, row.shard) for row in written],
        [(row[0], row[4]) for row in reference_shard_plan(rows, 5)],
    )


def test_byte_shards_query_matches_written_shards(spark, tmp_path, monkeypatch):
    rows = (
        [(n, generate_text(n, n % 7)) for n in range(40)]
        + [(20, "é" * 9)] * 60
        + [(None, None)] * 500
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "shards"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        positions = queries.byte_shards(spark, str(tmp_path))
    plan = reference_shard_plan(rows, 8)
    assert_same_rows(
        positions.select(
            "doc_id", "size", "text_crc32", "byte_offset", "shard", "slot"
        ).collect(),
        plan,
    )
    written = spark.read.parquet(str(tmp_path / "shards" / "documents")).collect()
    assert_same_rows([(row.doc_id, row.text) for row in written], rows)
    assert_same_rows(
        [(row.doc_id, row.shard) for row in written], [(row[0], row[4]) for row in plan]
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_shards(documents(spark, []), str(tmp_path / "shards"), 8)
    assert read_shard_positions(spark, str(tmp_path / "shards")).isEmpty()


def test_plan_handles_oversized_document_and_empty_input(spark):
    assert_same_rows(
        plan_shards(documents(spark, EDGE_CASE_TEXTS), 8).collect(),
        reference_shard_plan(list(enumerate(EDGE_CASE_TEXTS)), 8),
    )
    assert plan_shards(documents(spark, []), 8).isEmpty()
