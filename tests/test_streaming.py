"""Test streams that crash after writing a micro-batch but before committing it, so it is replayed on restart."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit, md5, sequence

from tests.shop import (
    FIRST_BATCH,
    EXPECTED_MARTS,
    SECOND_BATCH,
    SECOND_BATCH_WITHOUT_FEBRUARY,
    EXPECTED_TOTALS,
    EXPECTED_TOTALS_WITHOUT_FEBRUARY,
    write_delivery,
)
from tests.support import format_rows, data_files
from tillhouse.model import CUSTOMERS, TRANSACTIONS
from tillhouse.plans.marts import CHANNEL_MART
from tillhouse.plans.star import DerivedStarSchema, StoredStarSchema
from tillhouse.streaming import bronze, marts, runs, silver
from tillhouse.streaming.runs import run_available_now


@pytest.fixture
def drain_through_a_crash(monkeypatch):
    """Return a ``run_available_now`` wrapper that crashes and restarts after each micro-batch's first attempt."""
    attempted_ids = set()

    def create_crashing_writer(stream, target, apply_chunk):
        def apply_and_crash(micro_batch_df, micro_batch_id):
            apply_chunk(micro_batch_df, micro_batch_id)
            if micro_batch_id not in attempted_ids:
                attempted_ids.add(micro_batch_id)
                raise InterruptedError("power cut")

        return runs.chunk_writer(stream, target, apply_and_crash)

    def crash_and_resume(writer) -> None:
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_available_now(writer)
        run_available_now(writer)

    for module in (bronze, silver, marts):
        monkeypatch.setattr(module, "chunk_writer", create_crashing_writer)
    return crash_and_resume


@pytest.fixture
def feed_newest_first(spark, stocked_shop, drain_through_a_crash, tmp_path):
    """Return a function that streams the test batches through a job out of order: b2, then b1."""

    def stream_batches(source, create_writer) -> None:
        input_path = str(tmp_path / "inbox")
        for batch_id in ("b2", "b1"):
            batch_df = stocked_shop.bronze(source, [batch_id])
            batch_df.write.mode("append").parquet(input_path)
            drain_through_a_crash(
                create_writer(
                    spark.readStream.schema(batch_df.schema).parquet(input_path)
                )
            )

    return stream_batches


def test_sales_stream_updates_fact_and_totals_exactly_once(
    warehouse, feed_newest_first
):
    stream = silver.SalesStream(warehouse)
    feed_newest_first(TRANSACTIONS, stream.writer)
    assert stream.fact.read().count() == 8
    assert format_rows(stream.current_totals()) == EXPECTED_TOTALS


def test_late_arriving_customer_record_does_not_overwrite_newer_version(
    warehouse, feed_newest_first
):
    stream = silver.CustomerStream(warehouse)
    feed_newest_first(CUSTOMERS, stream.writer)
    assert format_rows(stream.dimension.read(), "customer_id", "age_band") == [
        "aa01 25_34",
        "ab02 unknown",
    ]


def test_streamed_daily_mart_matches_full_rebuild(warehouse, feed_newest_first):
    stream = marts.DailyChannelStream(warehouse)
    feed_newest_first(TRANSACTIONS, stream.writer)
    assert format_rows(stream.mart.read()) == EXPECTED_MARTS["mart.sales_daily_channel"]


def test_late_sale_rewrites_only_its_month_partition_and_counts_buyer_once(
    warehouse, stocked_shop
):
    stream = marts.DailyChannelStream(warehouse)
    first_batch_df = stocked_shop.bronze(TRANSACTIONS, ["b1"])
    stream.apply_chunk(first_batch_df, 0)
    files_before = data_files(f"{stream.mart.location.path}/part_month=2020-01-01")
    stream.apply_chunk(first_batch_df.filter("t_dat = '2019-02-01'"), 1)
    assert format_rows(stream.mart.read())[0] == "2019-02-01 1 20.0000 2 1 10.0000"
    assert (
        data_files(f"{stream.mart.location.path}/part_month=2020-01-01") == files_before
    )


def test_category_revenue_groups_unmatched_articles_separately(
    warehouse, stocked_shop, feed_newest_first
):
    stream = marts.CategoryRevenueStream(
        warehouse, DerivedStarSchema(stocked_shop).categories
    )
    feed_newest_first(TRANSACTIONS, stream.writer)
    assert format_rows(stream.table.read()) == [
        "2019-02-01 True None 1 10.0000",
        "2020-01-01 True Footwear 2 70.0000",
        "2020-01-01 True None 1 0.0508",
        "2020-01-01 True Upper 2 100.0000",
        "2020-02-01 False None 1 5.0000",
        "2020-02-01 True Upper 1 30.0000",
    ]


def test_file_stream_updates_totals_and_quarantines_malformed_row_unchanged(
    warehouse, drain_through_a_crash
):
    # Synthetic row with an invalid calendar date.
    malformed_row = ("2021-02-30", "aa01", "1", " 12,49", "web")
    for day, lines in [
        (1, FIRST_BATCH["transactions"]),
        (2, [malformed_row, *SECOND_BATCH["transactions"]]),
    ]:
        stream = silver.SalesFileStream(
            warehouse,
            write_delivery(warehouse, {"transactions": lines}, date(2021, 3, day)),
        )
        stream.note_arrivals()
        drain_through_a_crash(stream.writer())
    stream.catch_up()
    assert stream.ingest.rejected.read().collect() == [(*malformed_row, "20210302")]
    assert format_rows(stream.ingest.report()) == [
        "20210301 6 0 1 2019-02-01 2020-01-31 249.0508",
        "20210302 3 1 0 2020-01-20 2020-02-29 65.0000",
    ]
    assert format_rows(StoredStarSchema(warehouse).totals) == EXPECTED_TOTALS
    assert (
        format_rows(CHANNEL_MART.query(StoredStarSchema(warehouse)))
        == EXPECTED_MARTS["mart.sales_daily_channel"]
    )

    write_delivery(warehouse, SECOND_BATCH_WITHOUT_FEBRUARY, date(2021, 3, 2))
    stream.note_arrivals()
    drain_through_a_crash(stream.writer())
    stream.catch_up()
    assert (
        format_rows(StoredStarSchema(warehouse).totals)
        == EXPECTED_TOTALS_WITHOUT_FEBRUARY
    )
    assert stream.ingest.rejected.read().isEmpty()


def test_single_row_micro_batch_does_not_rewrite_existing_files(
    spark, warehouse, stocked_shop
):
    sales_stream = silver.SalesStream(warehouse)
    customer_stream = silver.CustomerStream(warehouse)
    for stream, source in [(sales_stream, TRANSACTIONS), (customer_stream, CUSTOMERS)]:
        single_row_df = stocked_shop.bronze(source, ["b2"]).limit(1)
        bulk_df = single_row_df.withColumn(
            "customer_id", explode(sequence(lit(1), lit(3000)))
        )
        stream.apply_chunk(
            bulk_df.withColumn("customer_id", md5(col("customer_id").cast("string"))), 0
        )
        files_before = data_files(warehouse.root)
        stream.apply_chunk(single_row_df, 1)
        assert files_before.items() < data_files(warehouse.root).items()
    assert (
        sales_stream.current_totals().count()
        == customer_stream.current_dimension().count()
        == 3001
    )
    customer_stream.fold()
    assert customer_stream.dimension.read().count() == 3001
