"""Test exact deduplication against reference SQL, for both heavy-hitter and infrequent digests."""

import duckdb
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings
from tillhouse.llm import queries
from tillhouse.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tillhouse.llm.queries_sql import EXACT_DEDUP_SQL


def run_reference_sql(docs) -> list[tuple]:
    return (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(EXACT_DEDUP_SQL)
        .fetchall()
    )


def test_exact_dedup_matches_reference_sql_on_sample(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    assert_same_rows(
        queries.exact_dedup(spark, sf_dir).collect(),
        run_reference_sql(queries.table(spark, sf_dir, "documents")),
    )


@pytest.mark.parametrize("counters", [8, 4096])
def test_result_is_independent_of_counter_count(spark, counters):
    texts = ["hot text" if n % 3 == 0 else f"text\t{n % 400}" for n in range(900)] + [
        "hot \n text",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, partitions=7)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            find_exact_duplicates(docs, counters).collect(), run_reference_sql(docs)
        )


def test_heavy_hitters_are_bounded_and_include_all_frequent_digests(spark):
    digest = expr(
        "cast(case when id % 3 = 0 then -1 when id % 10 = 1 then -2 else id end as string)"
    )
    heavy_hitters = find_heavy_hitters(
        spark.range(0, 60_000, numPartitions=70).select(digest.alias("text_sha256")),
        128,
    ).collect()
    assert {("-1",), ("-2",)} <= set(map(tuple, heavy_hitters)) and len(
        heavy_hitters
    ) <= 128


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a", None), (None, "b"), (1, "a"), (1, "a"), (2, "a")])
    )
    actual = [row[:4] for row in find_exact_duplicates(docs).collect()]
    assert_same_rows(
        actual,
        [
            (None, 1, 4, False),
            (None, None, 1, True),
            *[(1, 1, 4, True)] * 2,
            (2, 1, 4, False),
        ],
    )
    assert_conflicting_columns_preserved(
        deduplicated := drop_exact_duplicates(docs).collect()
    )
    assert_same_rows([row[:2] for row in deduplicated], [(1, "a"), (None, "b")])
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
