"""Tests for mart rebuilds, incremental refreshes, custom marts and the end-to-end load."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.shop import (
    FIRST_BATCH,
    EXPECTED_MARTS,
    SECOND_BATCH,
    SECOND_BATCH_WITHOUT_FEBRUARY,
    write_delivery,
    load_to_bronze,
)
from tests.support import format_rows, data_files, line, physical_plan, run_sql, sales
from tillhouse.jobs.bronze import build_deliveries
from tillhouse.jobs.checks import CHECKS
from tillhouse.jobs.lakehouse import load_all_layers, rollback_batches
from tillhouse.jobs.marts import rebuild_mart, rebuild_marts, refresh_marts
from tillhouse.jobs.reports import REPORTS, query_mart
from tillhouse.jobs.silver import load_batch
from tillhouse.model import (
    ALL_TABLES,
    DAILY_CHANNEL,
    MART_TABLES,
    REPEAT_CATEGORY,
    SALES_FACT,
    TableSpec,
)
from tillhouse.plans.marts import (
    CHANNEL_MART,
    REPEAT_MART,
    STANDARD_MARTS,
    Mart,
    daily_channel,
    sql_query,
)
from tillhouse.plans.questions import Question
from tillhouse.plans.star import StoredStarSchema
from tillhouse.queries import lakehouse, marts, marts_sql, silver, silver_sql
from tillhouse.session import run_concurrently


def read_stored_marts(warehouse) -> dict[str, list[str]]:
    return {
        spec.name: format_rows(warehouse.table(spec).read()) for spec in MART_TABLES
    }


def test_load_all_layers_produces_expected_marts_and_is_idempotent(warehouse):
    write_delivery(warehouse, FIRST_BATCH, date(2021, 3, 1))
    write_delivery(warehouse, SECOND_BATCH, date(2021, 3, 2))
    raw_area = write_delivery(
        warehouse,
        {**FIRST_BATCH, "articles": [("not a number", "", "")]},
        date(2021, 3, 3),
    )
    for incremental in (True, False):
        result = load_all_layers(
            warehouse, raw_area, build_deliveries(raw_area.load_dates()), incremental
        )
        assert result.loaded_batches == ["20210301", "20210302"]
        assert read_stored_marts(warehouse) == EXPECTED_MARTS


def test_refresh_matches_rebuild_and_skips_unaffected_partitions(shop):
    def list_2019_files() -> dict:
        return {
            path: mtime
            for path, mtime in data_files(f"{shop.root}/mart").items()
            if "=2019-" in path
        }

    rebuild_marts(shop)
    files_before = list_2019_files()
    load_batch(shop, "b2")
    refresh_marts(shop, ["b2"])
    assert read_stored_marts(shop) == EXPECTED_MARTS
    assert len(files_before) == 4 and list_2019_files() == files_before


def test_refresh_propagates_deleted_months_and_dimension_changes(shop):
    load_batch(shop, "b2")
    rebuild_marts(shop)
    dimension_changes = {
        "articles": [("3", "Baby", "")],
        "customers": [("ab02", "", "", "LEFT", "")],
    }
    load_to_bronze(
        shop, {**SECOND_BATCH_WITHOUT_FEBRUARY, **dimension_changes}, "b2", day=3
    )
    load_batch(shop, "b2")
    refresh_marts(shop, ["b2"])
    refreshed = read_stored_marts(shop)
    assert refreshed == {
        mart.spec.name: format_rows(mart.query(StoredStarSchema(shop)))
        for mart in STANDARD_MARTS
    }
    assert "2019-02-01 Baby 10.0000 1 1 1" in refreshed["mart.sales_monthly_category"]
    assert "2020-02" not in str(refreshed)


def test_failed_mart_keeps_existing_rows_and_does_not_block_other_marts(shop):
    rows_before = format_rows(rebuild_mart(shop, CHANNEL_MART).read())
    failing_mart = replace(
        CHANNEL_MART,
        query=lambda star: daily_channel(star.sales).withColumn("revenue", lit("lots")),
    )
    with pytest.raises(Exception, match="lots"):
        rebuild_marts(shop, [failing_mart, REPEAT_MART])
    assert format_rows(shop.table(DAILY_CHANNEL).read()) == rows_before
    assert shop.table(REPEAT_CATEGORY).read().count() == 2


def test_custom_mart_is_cast_to_declared_schema(shop):
    spec = TableSpec(
        "mart.by_age", {"age_band": "string", "revenue": "decimal(9,1)", "lines": "int"}
    )
    sql = """SELECT count(*) AS lines, 'spare' AS unused, sum(price) AS revenue, age_band
        FROM {sales} JOIN {customers} USING (customer_id) GROUP BY age_band"""
    stored_df = rebuild_mart(shop, Mart(spec, sql_query(sql))).read_as_stored()
    assert stored_df.dtypes == list(spec.columns.items())
    assert format_rows(stored_df) == ["18_24 140.0 3", "unknown 10.1 2"]


def test_revenue_can_exceed_price_precision(spark):
    row = daily_channel(
        sales(spark, [line("2020-01-01", price="99999999.9999")] * 3)
    ).first()
    assert (row.revenue, row.avg_item_price) == (
        Decimal("299999999.9997"),
        Decimal("99999999.9999"),
    )


def test_query_mart_prunes_month_partitions(shop):
    rebuild_mart(shop, CHANNEL_MART)
    for question, expected_dates in [
        (Question("one day", ["revenue"], "2020-01-31"), ["2020-01-31"]),
        (Question("so far", ["revenue"], through="2019-12-31"), ["2019-02-01"]),
    ]:
        result_df = query_mart(shop, DAILY_CHANNEL, [question])
        assert (
            format_rows(result_df, "sale_date") == expected_dates
            and len(result_df.inputFiles()) == 1
        )


def test_checks_detect_missing_and_stale_marts(shop):
    rebuild_marts(shop, STANDARD_MARTS[:3])
    load_batch(shop, "b2")
    missing_df = CHECKS["marts-published"].findings(shop).filter("NOT is_published")
    assert format_rows(missing_df, "table_reference") == [
        "mart.customer_rfm_monthly",
        "mart.repeat_purchase_category",
    ]
    reconciliation = format_rows(
        CHECKS["mart-revenue"].findings(shop), "sale_month", "is_balanced"
    )
    assert reconciliation == ["2019-02-01 True", "2020-01-01 False", "2020-02-01 False"]


def test_duplicate_key_is_reported(shop):
    table = rebuild_mart(shop, REPEAT_MART)
    table.append(table.read().filter("category = 'Upper'"))
    assert CHECKS["table-keys"].findings(shop).collect() == [
        (REPEAT_CATEGORY.name, '{"category":"Upper"}', 2)
    ]


def test_all_registered_reports_and_checks_run_on_stored_warehouse(spark, shop):
    load_batch(shop, "b2")
    rebuild_marts(shop)
    queries = {**REPORTS, **{name: check.findings for name, check in CHECKS.items()}}
    results = run_concurrently(
        spark,
        *(lambda query=query: format_rows(query(shop)) for query in queries.values()),
    )
    results_by_name = dict(zip(queries, results, strict=True))
    assert {name for name, rows in results_by_name.items() if not rows} == {
        "top-september-categories",
        "dimension-keys",
        "double-loaded",
        "lagging-totals",
        "table-keys",
    }
    assert results_by_name["recent-channel-revenue"] == [
        "1 2020-01-01 2020-02-29 105.0508 4",
        "2 2020-01-01 2020-02-29 100.0000 3",
    ]
    assert results_by_name["sales-grain"] == ["2020-01-15 aa01 1 1 2 1 1"]
    assert "b2 customer_id 3 0 1 1 5.0000" in results_by_name["references"]


def test_load_report_matches_written_marts(spark, data_dir):
    report = {row.mart_name: row for row in marts.load_marts(spark, data_dir).collect()}
    assert len(report) == len(STANDARD_MARTS)
    for mart, (_, sql) in zip(STANDARD_MARTS, marts_sql.MART_STATEMENTS, strict=True):
        totals_sql = f"SELECT count(*), coalesce(sum({mart.money}), 0), coalesce(sum({mart.count}), 0) FROM ({sql})"
        row = report[mart.spec.name]
        assert [(row.row_count, row.money_total, row.count_total)] == run_sql(
            data_dir, totals_sql
        ).fetchall()
        assert (row.file_count > 0) == (row.total_bytes > 0) == (row.row_count > 0)


def test_storage_profile_row_counts_and_totals_reconcile(spark, data_dir):
    stats_by_month = {
        row.sale_month: row[1:]
        for row in silver.table_storage_profile(spark, data_dir).collect()
    }
    grand_total = stats_by_month.pop(None)
    expected_counts = run_sql(
        data_dir,
        f"SELECT {marts_sql.SALE_MONTH}, count(*) FROM ({silver_sql.SALES}) GROUP BY 1",
    )
    assert {month: stats[0] for month, stats in stats_by_month.items()} == dict(
        expected_counts.fetchall()
    )
    assert grand_total == tuple(
        sum(stats[i] for stats in stats_by_month.values()) for i in range(3)
    )


def test_inventory_lists_all_tables_and_leaves_catalog_unchanged(spark, datasets):
    databases_before = spark.catalog.listDatabases()
    inventory = {
        row.table_name: row
        for row in lakehouse.lakehouse_inventory(spark, datasets["odd"]).collect()
    }
    assert spark.catalog.listDatabases() == databases_before
    assert {name: row.description for name, row in inventory.items()} == {
        s.name: s.description for s in ALL_TABLES
    }
    assert inventory[SALES_FACT.name].partition_columns == ["batch_id", "part_month"]
    for spec, sql in marts_sql.MART_STATEMENTS:
        data_columns = [
            name
            for name in spec.columns
            if name not in inventory[spec.name].partition_columns
        ]
        assert inventory[spec.name].data_columns == [
            f"{name} {spec.columns[name]}" for name in data_columns
        ]
        assert len(data_columns) == len(spec.columns) - spec.monthly
        assert inventory[spec.name].rows_from_files == len(
            run_sql(datasets["odd"], sql).fetchall()
        )


def test_reloading_unchanged_dimension_rows_does_not_rewrite_old_partitions(shop):
    rebuild_marts(shop)
    files_before = data_files(f"{shop.root}/mart")
    load_to_bronze(
        shop,
        {**FIRST_BATCH, "transactions": [("2020-06-01", "aa01", "1", "5", "1")]},
        "b3",
        day=3,
    )
    load_batch(shop, "b3")
    refresh_marts(shop, ["b3"])
    rewritten_files = files_before.keys() - data_files(f"{shop.root}/mart").keys()
    assert all(path.startswith("repeat_purchase_category") for path in rewritten_files)


def test_rollback_removes_batch_without_rewriting_other_batches(shop):
    def read_all_tables() -> list[list[str]]:
        return run_concurrently(
            shop.spark,
            *(
                lambda spec=spec: format_rows(shop.table(spec).read())
                for spec in ALL_TABLES
            ),
        )

    rebuild_marts(shop)
    expected = [
        [row for row in table_rows if not row.endswith(" b2")]
        for table_rows in read_all_tables()
    ]
    b1_files = {
        path: mtime
        for path, mtime in data_files(shop.root).items()
        if "batch_id=b1" in path
    }
    load_batch(shop, "b2")
    refresh_marts(shop, ["b2"])
    for _ in range(2):
        rollback_batches(shop, ["b2", "never loaded"])
        assert read_all_tables() == expected
    assert b1_files.items() <= data_files(shop.root).items()


def test_loads_refresh_catalog_tables_and_date_filters_skip_other_months(spark, shop):
    catalog_warehouse = replace(shop, catalog_prefix="current_")
    for batch_id, expected_count in [("b1", 5), ("b2", 8)]:
        load_batch(catalog_warehouse, batch_id)
        refresh_marts(catalog_warehouse, [batch_id])
        assert spark.table("current_silver.fact_sales_line").count() == expected_count
        assert (
            spark.sql(
                "SELECT sum(items_sold) FROM current_mart.sales_daily_channel"
            ).first()[0]
            == expected_count
        )

    february_df = spark.sql(
        "SELECT * FROM current_mart.customer_rfm_monthly WHERE snapshot_month = DATE '2020-02-29'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*snapshot_month[^]]*2020-02-29",
        physical_plan(february_df),
    )
    assert february_df.count() == 3
    expected_count = spark.sql(
        "SELECT * FROM current_silver.fact_sales_line WHERE sale_date >= DATE '2020-02-01'"
    )
    scan = expected_count._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        len(expected_count.collect())
        == scan.metrics().apply("numOutputRows").value()
        == 2
    )
