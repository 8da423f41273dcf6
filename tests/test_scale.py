"""Test scalability: physical plan shapes and the code paths used for large inputs."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from tests.support import data_files, physical_plan, settings
from tillhouse.model import PAIR_KEY, TableSpec
from tillhouse.operators.bloom import maybe_among, surely_not_among
from tillhouse.operators.joins import BROADCAST_LIMIT_KEY, join_dimension
from tillhouse.operators.sizing import repartition_for_write
from tillhouse.plans.marts import daily_channel, monthly_category, rfm_monthly
from tillhouse.plans.revisions import plan_channel_refresh
from tillhouse.plans.star import StoredStarSchema
from tillhouse.plans.totals import compute_totals_for_pairs
from tillhouse.queries import customers, raw, reports, semantic, silver
from tillhouse.sources.scratch import materialize

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_CONF = {**NO_AUTO_BROADCAST_CONF, BROADCAST_LIMIT_KEY: "0"}
SMALL_PARTITIONS_CONF = {
    ADVISORY_PARTITION_SIZE_KEY: "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed_sales(spark):
    """Return skewed sales where one article, one customer and one month each account for a third of the rows."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS article_id",
        "md5(string(if(id % 3 = 1, 0, id))) AS customer_id",
        "date_add(DATE '2020-01-01', int(if(id % 3 = 2, id % 31, id % 700))) AS sale_date",
        "trunc(sale_date, 'month') AS sale_month",
        "CAST(1 AS decimal(12,4)) AS price",
    )


def test_dimension_is_broadcast_only_within_size_limit(spark):
    dimension_df = spark.range(100).withColumn("name", repeat(lit("x"), 1000))
    for limit, expected_join in [
        ("200000", "BroadcastHashJoin"),
        ("50000", "SortMergeJoin"),
    ]:
        with settings(spark, {**NO_AUTO_BROADCAST_CONF, BROADCAST_LIMIT_KEY: limit}):
            assert expected_join in physical_plan(
                join_dimension(spark.range(1000), dimension_df, "id")
            )


def test_derived_dimension_is_not_recomputed_after_size_check(spark):
    counts_df = spark.range(500).groupBy((col("id") % 100).alias("id")).count()
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = join_dimension(spark.range(1000), counts_df, "id")
        assert "Aggregate" not in physical_plan(
            joined_df
        ) and "BroadcastHashJoin" in physical_plan(joined_df)
        assert sorted(joined_df.collect()) == [(key, 5) for key in range(100)]


def test_category_mart_scans_customer_id_once_and_prunes_partitions(shop):
    star = StoredStarSchema(shop)
    plan = physical_plan(
        monthly_category(star.sales, star.categories).filter(
            "sale_month = DATE '2020-01-01'"
        )
    )
    scans = re.findall(r"FileScan.*fact_sales_line.*", plan)
    assert (
        sum("customer_id" in scan for scan in scans)
        == sum("price" in scan for scan in scans)
        == 1
    )
    assert all(
        re.search(r"PartitionFilters: \[[^]]*part_month[^]]*2020-01", scan)
        for scan in scans
    )


@pytest.mark.parametrize("limit", ["0", "1000"])
def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, skewed_sales, limit
):
    categories_df = (
        spark.range(2000)
        .groupBy((col("id") % 1000).alias("article_id"))
        .agg(F.max("id").alias("category"))
    )
    with settings(
        spark,
        {**NO_AUTO_BROADCAST_CONF, BROADCAST_LIMIT_KEY: limit, **SMALL_PARTITIONS_CONF},
    ):
        mart_df = monthly_category(skewed_sales, categories_df)
        assert sum(row.items_sold for row in mart_df.collect()) == 90_000
        assert "skew=true" in physical_plan(mart_df)


def test_skewed_month_partition_is_written_by_multiple_tasks(
    spark, warehouse, skewed_sales
):
    table = warehouse.table(
        TableSpec("silver.lines", dict(skewed_sales.dtypes), month_of="sale_date")
    )
    with settings(
        spark, {**SMALL_PARTITIONS_CONF, ADVISORY_PARTITION_SIZE_KEY: "400k"}
    ):
        table.replace(skewed_sales)
    assert len(data_files(f"{table.location.path}/part_month=2020-01-01")) > 1
    assert table.read().count() == 90_000


def test_copy_is_shuffled_before_write_only_when_unclustered(spark):
    df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "id DIV 1000 AS in_order", "id % 80 AS scattered"
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert "Exchange" not in physical_plan(
            repartition_for_write(df, ["in_order"], is_copy=True)
        )
        assert "REBALANCE" in physical_plan(
            repartition_for_write(df, ["scattered"], is_copy=True)
        )


def test_rfm_aggregates_before_first_shuffle_and_explodes_after_last(skewed_sales):
    plan_nodes = re.findall(
        r"Generate|Exchange|partial_count|Join",
        physical_plan(rfm_monthly(skewed_sales)),
    )
    assert plan_nodes == ["Generate", "Exchange", "Exchange", "partial_count"]


def test_replay_filters_unaffected_pairs_before_shuffle_even_above_broadcast_limit(
    spark, skewed_sales
):
    affected_pairs_df = materialize(
        skewed_sales.filter("article_id % 10 = 1").select(*PAIR_KEY).distinct()
    )
    with settings(spark, NO_BROADCAST_CONF):
        totals_df = compute_totals_for_pairs(skewed_sales, affected_pairs_df)
        plan_nodes = re.findall(
            r"\bExchange|partial_count|\w+Join|Range", physical_plan(totals_df)
        )
        assert plan_nodes[:5] == [
            "SortMergeJoin",
            "Exchange",
            "partial_count",
            "BroadcastHashJoin",
            "Range",
        ]
        assert totals_df.agg(F.sum("purchase_cnt")).first()[0] == 6000


@pytest.mark.parametrize(
    ("words", "most"), [(1 << 20, 1001), (256, 2500), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(spark, words, most):
    df = spark.range(100_001).selectExpr("nullif(id, 100000) AS id")
    keys_df = spark.range(0, 100_000, 100)
    candidates_df, excluded_df = (
        filter_fn(df, keys_df, ["id"], words)
        for filter_fn in (maybe_among, surely_not_among)
    )
    assert candidates_df.filter("id % 100 = 0").count() == 1000
    assert 100_001 - excluded_df.count() == candidates_df.count() <= most


def test_marts_prune_columns_and_partitions(shop):
    star = StoredStarSchema(shop)
    assert "article_id" not in physical_plan(daily_channel(star.sales))
    for filtered_df in (
        plan_channel_refresh(star, [date(2020, 1, 1)]).rows,
        rfm_monthly(star.sales, [date(2020, 1, 31)]),
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*part_month[^]]*2020-01",
            physical_plan(filtered_df),
        )


def test_question_filters_are_pushed_down(spark, datasets):
    for query, expected_filter in [
        (semantic.bi_daily_channel_questions, "GreaterThanOrEqual(t_dat,2020-01-15)"),
        (semantic.bi_customer_rfm_questions, "EqualTo(customer_id,0000"),
    ]:
        assert (
            expected_filter
            in physical_plan(query(spark, datasets["sample"])).partition(
                "PushedFilters"
            )[2]
        )


@pytest.mark.parametrize(
    ("query", "first", "last"),
    [
        (semantic.bi_monthly_category_questions, "2020-06-01", "2020-06-30"),
        (semantic.bi_customer_segment_questions, "2019-12-01", "2020-02-29"),
        (reports.bi_top_categories_september, "2019-09-01", "2019-09-30"),
        (reports.bi_segment_buyers_last_month, "2020-12-01", "2021-01-31"),
    ],
)
def test_monthly_questions_push_date_range_down_to_every_scan(
    spark, datasets, query, first, last
):
    scans = re.findall(
        r"FileScan.*bronze_transactions.*",
        physical_plan(query(spark, datasets["sample"])),
    )
    assert scans and all(f"GreaterThanOrEqual(t_dat,{first})" in scan for scan in scans)
    assert all(f"LessThanOrEqual(t_dat,{last})" in scan for scan in scans)
