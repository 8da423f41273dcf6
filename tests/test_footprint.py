"""Tests for per-task data size, shuffles and file layout during loads. All data is synthetic."""

from __future__ import annotations

import dataclasses
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    format_rows,
    create_df,
    line,
    physical_plan,
    settings,
    transactions,
)
from tillhouse.errors import CorruptTableError
from tillhouse.jobs.checks import broken_keys, marts_published
from tillhouse.jobs.ledger import Ledger
from tillhouse.jobs.marts import rebuild_marts, refresh_marts
from tillhouse.jobs.silver import backfill, load_batch, load_fact
from tillhouse.model import (
    DIM_ARTICLE,
    DIM_CUSTOMER,
    PAIR_TOTALS,
    RFM_MONTHLY,
    TRANSACTIONS,
    TableSpec,
)
from tillhouse.operators.sizing import MAX_HELD_BYTES
from tillhouse.plans.answers import match_mart_rows
from tillhouse.plans.contents import _row_digests, count_row_changes, with_file_path
from tillhouse.plans.marts import BASKET_MARTS, rfm_monthly
from tillhouse.plans.silver import to_sales_lines
from tillhouse.plans.star import StoredStarSchema
from tillhouse.plans.totals import merge_totals, pair_totals
from tillhouse.session import create_local_dataframe
from tillhouse.sources.bucketed import BucketedTable
from tillhouse.sources.dataset import QUESTION_COLUMNS, Dataset
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.silver import SalesStream

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def lines(spark, count: int):
    """Generate sales lines for 500 customers over two years. Spark estimates the input at 8 bytes per row."""
    return spark.range(0, count, numPartitions=4).selectExpr(
        "md5(string(id % 500)) AS customer_id",
        "id % 97 AS article_id",
        "date_add(DATE '2020-01-01', int(id % 701)) AS sale_date",
        "trunc(sale_date, 'month') AS sale_month",
        "CAST(id % 7 AS decimal(12,4)) AS price",
    )


def assert_sorted_and_compressed(table) -> None:
    files = [
        pq.ParquetFile(path) for path in Path(table.location.path).rglob("*.parquet")
    ]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    for file in files:
        customer_ids = file.read()["customer_id"].to_pylist()
        assert customer_ids == sorted(customer_ids)


def assert_one_file_per_customer(table) -> None:
    paths = Path(table.location.path).rglob("*.parquet")
    customers_per_file = [
        set(pq.ParquetFile(path).read()["customer_id"].to_pylist()) for path in paths
    ]
    assert len(customers_per_file) == table.bucket_count() > 1
    assert sum(map(len, customers_per_file)) == len(set().union(*customers_per_file))


def count_customer_shuffles(warehouse, monkeypatch, build_fn) -> list[int]:
    """Run ``build_fn`` and return the number of shuffles on ``customer_id`` for each mart in ``BASKET_MARTS``."""
    plans, original_replace = {}, Table.replace

    def capture_plan(table, df, *args, **kwargs):
        plans[table.spec.name] = physical_plan(df)
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", capture_plan)
    build_fn(warehouse)
    for mart in BASKET_MARTS:
        expected_df = mart.spec.conform(mart.query(StoredStarSchema(warehouse)))
        assert format_rows(warehouse.table(mart.spec).read()) == format_rows(
            expected_df
        )
    return [
        len(
            re.findall(r"Exchange hashpartitioning.*customer_id", plans[mart.spec.name])
        )
        for mart in BASKET_MARTS
    ]


def test_rfm_partition_count_scales_with_input_size(spark):
    for num_partitions in (20, 200):
        plan = physical_plan(
            rfm_monthly(
                lines(spark, num_partitions * MAX_HELD_BYTES // 8), [date(2020, 1, 31)]
            )
        )
        assert re.search(
            rf"hashpartitioning\(customer_id#\d+, {num_partitions}\), REPARTITION_BY_NUM",
            plan,
        )


def test_bucket_count_respects_task_size_limit(spark, warehouse):
    totals = warehouse.table(PAIR_TOTALS)
    totals.replace(
        pair_totals(lines(spark, 20 * MAX_HELD_BYTES // 8).filter("article_id = 0"))
    )
    assert totals.bucket_count() == 20


def test_totals_are_stored_sorted_and_compressed(spark, warehouse):
    totals = warehouse.table(PAIR_TOTALS)
    sales_df = lines(spark, 2000)
    totals.rebuild(sales_df, pair_totals)
    assert_sorted_and_compressed(totals)
    assert format_rows(totals.read()) == format_rows(
        PAIR_TOTALS.for_readers(pair_totals(sales_df))
    )


def test_totals_shuffle_once_unless_skew_requires_preaggregation(
    spark, warehouse, monkeypatch
):
    plans, uniform_df = [], lines(spark, 400_000)
    skewed_df = uniform_df.selectExpr(
        "'guest' AS customer_id",
        "article_id DIV 90 AS article_id",
        "sale_date",
        "price",
    )
    monkeypatch.setattr(
        BucketedTable,
        "_write",
        lambda self, df, num_buckets: plans.append(physical_plan(df)),
    )
    for sales_df in (uniform_df, skewed_df):
        warehouse.table(PAIR_TOTALS).rebuild(sales_df, pair_totals)
    uniform_ops, skewed_ops = (
        re.findall("Exchange|partial_min", plan) for plan in plans
    )
    assert uniform_ops == ["partial_min", "Exchange"] and skewed_ops[-2:] == [
        "Exchange",
        "partial_min",
    ]


def test_repairs_are_counted_without_shuffling_totals(spark, warehouse):
    ledger = Ledger(warehouse)
    ledger.totals.replace(pair_totals(lines(spark, 48_500)))
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        repairs_df = ledger.repair()
        assert "hashpartitioning(customer_id" not in physical_plan(repairs_df)
        assert repairs_df.selectExpr(
            "sum(pair_cnt)", "sum(inserted_pairs + deleted_pairs)"
        ).first() == (48_500, 0)


def test_lagging_pairs_shuffles_only_fact_table(spark, shop):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = physical_plan(Ledger(shop).lagging_pairs())
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_reading_streaming_totals_shuffles_only_pending_rows(spark, shop, monkeypatch):
    stream = SalesStream(shop)
    stream.apply_chunk(shop.bronze(TRANSACTIONS, ["b1"]), 0)
    monkeypatch.setattr("tillhouse.streaming.silver.FOLD_SHARE", 1000)
    stream.apply_chunk(shop.bronze(TRANSACTIONS, ["b2"]), 1)
    plan = physical_plan(stream.current_totals())
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_monthly_mart_is_stored_sorted_and_compressed(spark, warehouse):
    mart = warehouse.table(RFM_MONTHLY)
    rfm_df = rfm_monthly(lines(spark, 600))
    mart.replace(rfm_df)
    assert_sorted_and_compressed(mart)
    assert format_rows(mart.read()) == format_rows(RFM_MONTHLY.conform(rfm_df))


def test_unrequested_customers_are_filtered_before_shuffle(spark, warehouse):
    mart = warehouse.table(RFM_MONTHLY)
    mart.replace(rfm_monthly(lines(spark, 30)))
    request = {
        "question_id": "q",
        "target_mart": RFM_MONTHLY.name,
        "customer_id": mart.read().first().customer_id,
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        matched_df = match_mart_rows(
            create_df(spark, QUESTION_COLUMNS, [request]), [mart]
        )
        assert re.search("BroadcastHashJoin.*LeftSemi", physical_plan(matched_df))
        assert [row.group_key for row in matched_df.collect()] == [
            request["customer_id"]
        ]


def test_row_diff_compares_only_replaced_files(spark, warehouse):
    table = warehouse.table(
        TableSpec("silver.notes", {"batch_id": "string", "n": "int"}, unit="batch_id")
    )
    table.replace(
        create_local_dataframe(
            spark,
            [("a", 1), ("a", 2), ("b", 1), ("b", 1), ("b", None)],
            "batch_id string, n int",
        )
    )
    before_df = materialize(with_file_path(table.read()))
    table.replace(
        create_local_dataframe(spark, [("b", 1), ("b", 3)], "batch_id string, n int"),
        ["b"],
    )
    after_df = with_file_path(table.read())
    assert _row_digests("notes", before_df, after_df).dropna().count() == 5
    assert count_row_changes({"notes": before_df}, {"notes": after_df}).collect() == [
        ("notes", 5, 4, 2, 1)
    ]


def test_duplicate_keys_in_bucketed_table_are_found_without_shuffling_by_key(
    spark, warehouse
):
    totals_df = pair_totals(lines(spark, 50))
    warehouse.table(PAIR_TOTALS).replace(
        totals_df.union(totals_df.filter("article_id = 7"))
    )
    violations_df = broken_keys(warehouse)
    assert not re.search(
        r"hashpartitioning\(customer_id#\d+, article_id", physical_plan(violations_df)
    )
    assert format_rows(violations_df, "table_name", "row_cnt") == [
        f"{PAIR_TOTALS.name} 2"
    ]


def test_large_mart_key_checks_shuffle_only_candidate_duplicates(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.plans.duplicates.MAX_HELD_BYTES", 0, raising=False)
    rows = [
        {"customer_id": name, "snapshot_month": "2020-01-31"}
        for name in ("a", "b", "b", "b", None, None)
    ]
    warehouse.table(RFM_MONTHLY).replace(create_df(spark, RFM_MONTHLY.columns, rows))
    violations_df = broken_keys(warehouse)
    published_df = marts_published(warehouse).filter("is_published")
    assert "LeftSemi" in physical_plan(violations_df) and "LeftSemi" in physical_plan(
        published_df
    )
    assert format_rows(violations_df, "row_cnt") == ["2", "3"]
    assert format_rows(published_df, "row_count", "repeated_keys", "null_segments") == [
        "6 2 6"
    ]


def test_rebuild_avoids_per_mart_customer_shuffles(shop, monkeypatch):
    assert count_customer_shuffles(shop, monkeypatch, rebuild_marts) == [0, 0, 0, 0]


def test_corrupt_article_dimension_does_not_block_independent_marts(shop):
    (Path(shop.table(DIM_ARTICLE).location.path) / "part_all=9").mkdir()
    with pytest.raises(CorruptTableError):
        rebuild_marts(shop)
    assert (
        shop.table(RFM_MONTHLY).read().count()
        == rfm_monthly(StoredStarSchema(shop).sales).count()
        > 0
    )


def test_refresh_avoids_per_mart_customer_shuffles(spark, shop, monkeypatch):
    sale_dates = [
        date(year, month, 28) for year in range(2018, 2023) for month in range(1, 5)
    ]
    load_fact(
        shop,
        transactions(
            spark, [line(day, "regular", 404, batch_id="b0") for day in sale_dates]
        ),
    )
    rebuild_marts(shop)
    load_batch(shop, "b2")
    assert count_customer_shuffles(
        shop, monkeypatch, lambda warehouse: refresh_marts(warehouse, ["b2"])
    ) == [0, 0, 0, 0]


def test_large_rfm_mart_is_written_without_repartitioning(spark, warehouse):
    sales_df = lines(spark, 10 * MAX_HELD_BYTES // 8).filter("article_id = 0")
    mart = warehouse.table(RFM_MONTHLY)
    rfm_df = rfm_monthly(sales_df, [date(2020, 1, 31)])
    mart.replace(rfm_df)
    assert len(list(Path(mart.location.path).rglob("*.parquet"))) == 10
    assert_sorted_and_compressed(mart)
    assert format_rows(mart.read()) == format_rows(RFM_MONTHLY.conform(rfm_df))


@pytest.mark.parametrize(
    "reach_sales",
    [Warehouse, lambda spark, path: Dataset(spark, path).bronze(TRANSACTIONS)],
)
def test_max_partition_bytes_is_lowered_unless_set_in_session(
    spark, datasets, reach_sales
):
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "1g"}):
        reach_sales(spark, datasets["empty"])
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
        reach_sales(spark, datasets["empty"])
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "16m"


def test_backfill_shuffles_each_dimension_once(shop, monkeypatch):
    written_dfs = {}
    monkeypatch.setattr(
        BucketedTable,
        "_write",
        lambda table, df, _: written_dfs.update({table.spec.name: df}),
    )
    backfill(shop)
    assert [
        physical_plan(written_dfs[spec.name]).count("Exchange")
        for spec in (DIM_ARTICLE, DIM_CUSTOMER)
    ] == [1, 1]


def test_totals_store_each_customer_in_one_file(spark, warehouse):
    totals = warehouse.table(PAIR_TOTALS)
    totals.rebuild(lines(spark, 200_000), pair_totals)
    assert_one_file_per_customer(totals)
    assert totals.read().selectExpr("count(*)", "sum(purchase_cnt)").first() == (
        48_500,
        200_000,
    )


def test_totals_bucketed_by_pair_are_rebucketed_by_customer_on_next_merge(
    spark, warehouse
):
    sales_df = lines(spark, 97_000)
    totals = warehouse.table(PAIR_TOTALS)
    warehouse.table(dataclasses.replace(PAIR_TOTALS, bucket_by=())).rebuild(
        sales_df, pair_totals
    )
    metadata_file = totals.location / "_last_write"
    metadata_file.write(metadata_file.read().partition(b",")[0], overwrite=True)
    totals.merge(sales_df, merge_totals, reduce=pair_totals)
    assert_one_file_per_customer(totals)
    assert totals.read().groupBy("purchase_cnt").count().collect() == [(4, 48_500)]


def test_merge_and_replay_preserve_customer_bucketing_under_skew(spark, warehouse):
    column_exprs = {
        "customer_id": "if(price < 3, 'guest', customer_id)",
        "sale_date": "date_add(DATE '2020-01-01', day(sale_date))",
        "batch_id": "if(year(sale_month) = 2020, 'b1', 'b2')",
        "sales_channel_id": "1",
        "ingest_ts": "TIMESTAMP_NTZ '2022-01-01'",
        "source_file_name": "'file.csv'",
    }
    sales_df = lines(spark, 800_000).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    ledger = Ledger(warehouse)
    expected = format_rows(PAIR_TOTALS.for_readers(pair_totals(sales_df)))
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        ledger.load(sales_df, ["b1"])
        for expected_replayed in ([], ["b2"]):
            assert ledger.load(sales_df, ["b2"]).replayed == expected_replayed
            assert_one_file_per_customer(ledger.totals)
            assert format_rows(ledger.totals.read()) == expected
        assert ledger.lagging_pairs().isEmpty()


def test_replay_shuffles_affected_pairs_once_regardless_of_count(
    spark, shop, monkeypatch
):
    plans, original_append = [], Table.append

    def capture_plan(table, df):
        plans.append(physical_plan(df))
        original_append(table, df)

    monkeypatch.setattr(Table, "append", capture_plan)
    monkeypatch.setattr(
        BucketedTable,
        "_write",
        lambda self, df, num_buckets: plans.append(physical_plan(df)),
    )
    monkeypatch.setattr(
        BucketedTable, "_buckets_for", lambda self, *inputs: self.bucket_count()
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert Ledger(shop).load(
            to_sales_lines(shop.bronze(TRANSACTIONS)), ["b1"]
        ).replayed == ["b1"]
    shuffles = re.findall(
        r"\bExchange (?:hashpartitioning\(customer_id|SinglePartition)", "".join(plans)
    )
    assert len(plans) == 2 and len(shuffles) == 1


def test_replay_preserves_unaffected_pairs_despite_prefilter_false_positives(
    spark, warehouse, monkeypatch
):
    def make_batch(batch_id, *purchases):
        rows = [
            line("2020-01-05", customer, price=price, batch_id=batch_id)
            for customer, price in purchases
        ]
        return to_sales_lines(transactions(spark, rows))

    monkeypatch.setattr(
        "tillhouse.plans.totals.maybe_among",
        lambda rows, keys, on: rows.dropna(subset=on),
    )
    ledger = Ledger(warehouse)
    ledger.backfill(
        make_batch("b1", ("kept", 1), ("grown", 2), ("fixed", 3)).union(
            make_batch("b2", ("fixed", 4), ("gone", 5))
        )
    )
    ledger.write_fact(make_batch("b3", ("kept", 6), ("waiting", 7)), ["b3"], defer=True)
    corrected_df = make_batch(
        "b2", ("fixed", 8), ("fixed", 8), ("unpriced", None), (None, 9)
    )
    ledger.load(
        corrected_df.union(
            make_batch("b4", ("fixed", 10), ("grown", 11), ("new", 12), (None, 13))
        ),
        ["b2", "b4"],
    )
    assert format_rows(
        ledger.totals.read(),
        "customer_id",
        "purchase_cnt",
        "total_revenue",
        "avg_price",
    ) == [
        "fixed 4 29.0000 7.2500",
        "grown 2 13.0000 6.5000",
        "kept 1 1.0000 1.0000",
        "new 1 12.0000 12.0000",
        "unpriced 1 None None",
    ]


@pytest.mark.parametrize("tasks", [12, 40])
def test_large_rfm_mart_has_no_shuffle_with_fixed_partition_count(spark, tasks):
    plan = physical_plan(
        rfm_monthly(lines(spark, tasks * MAX_HELD_BYTES // 8), [date(2020, 1, 31)])
    )
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan) == [
        str(tasks)
    ]


@pytest.mark.parametrize("guest", ["'guest'", "NULL"])
def test_large_rfm_mart_preaggregates_skewed_customer_without_changing_results(
    spark, monkeypatch, guest
):
    sales_df = lines(spark, 400_000).withColumn(
        "customer_id", F.expr(f"if(price < 4, {guest}, customer_id)")
    )
    expected = format_rows(rfm_monthly(sales_df))
    monkeypatch.setattr("tillhouse.operators.sizing.MAX_HELD_BYTES", 200_000)
    rfm_df = rfm_monthly(sales_df)
    plan_ops = re.findall(
        "Generate|Union|Exchange|partial_count", physical_plan(rfm_df)
    )
    assert plan_ops == [
        "Generate",
        "Union",
        "partial_count",
        "Exchange",
        "Exchange",
        "Exchange",
        "partial_count",
    ]
    assert format_rows(rfm_df) == expected
