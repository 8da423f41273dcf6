"""Test star schema batch loads: new batches, corrections, partial loads and recovery from interrupted loads."""

from __future__ import annotations

import shutil
from datetime import date
from itertools import permutations
from random import Random

import pytest

from tests.shop import (
    SECOND_BATCH,
    SECOND_BATCH_WITHOUT_FEBRUARY,
    EXPECTED_TOTALS,
    EXPECTED_TOTALS_WITHOUT_FEBRUARY,
    load_to_bronze,
)
from tests.support import (
    format_rows,
    data_files,
    create_df,
    line,
    sales,
    make_audit_values,
    transactions,
)
from tillhouse.errors import LoadRejectedError, CorruptTableError
from tillhouse.jobs.dimensions import upsert_customers
from tillhouse.jobs.ledger import Ledger, FactWriteResult
from tillhouse.jobs.silver import (
    backfill,
    extend_calendar,
    load_backlog,
    load_batch,
    load_fact,
    storage_report,
)
from tillhouse.model import CUSTOMERS, DIM_CUSTOMER, SILVER_TABLES
from tillhouse.plans.silver import batch_months, plan_month_loads
from tillhouse.plans.star import StoredStarSchema
from tillhouse.plans.totals import pair_totals
from tillhouse.sources.bucketed import BucketedTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.warehouse import Warehouse

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


def totals(warehouse) -> list[str]:
    return format_rows(StoredStarSchema(warehouse).totals)


def content(warehouse) -> dict[str, list[str]]:
    return {
        spec.name: format_rows(warehouse.table(spec).read()) for spec in SILVER_TABLES
    }


def test_new_batch_is_merged_into_every_table(shop):
    assert load_batch(shop, "b2") == FactWriteResult(new=["b2"], replayed=[])
    star = StoredStarSchema(shop)
    assert format_rows(
        star.articles,
        "article_id",
        "product_group_name",
        "is_ladieswear",
        "is_menswear",
        "is_kids",
    ) == [
        "1 Upper True False False",
        "2 Footwear False True False",
        "3 None False False True",
    ]
    assert format_rows(star.customers) == [
        "aa01 0 1 ACTIVE None 25 None 25_34 True True",
        "ab02 None None None None None None unknown False False",
    ]
    assert (star.calendar.count(), star.sales.count()) == (394, 8)
    assert totals(shop) == EXPECTED_TOTALS


def test_load_batch_is_idempotent(shop):
    before = content(shop)
    assert load_batch(shop, "b1") == FactWriteResult(new=[], replayed=["b1"])
    assert content(shop) == before


def test_correction_deletes_obsolete_months_and_pairs(shop):
    load_batch(shop, "b2")
    load_to_bronze(shop, SECOND_BATCH_WITHOUT_FEBRUARY, "b2", day=3)
    load_batch(shop, "b2")
    assert totals(shop) == EXPECTED_TOTALS_WITHOUT_FEBRUARY
    assert StoredStarSchema(shop).sales.filter("sale_date >= '2020-02-01'").isEmpty()


def test_partial_load_with_skip_totals_leaves_totals_stale_until_full_load(shop):
    ledger = Ledger(shop)
    files_before = data_files(ledger.totals.location.path)
    load_batch(shop, "b2", months=[FEBRUARY], skip_totals=True)
    assert data_files(ledger.totals.location.path) == files_before
    assert format_rows(ledger.lagging_pairs()) == [
        "aa01 1 2 3 30.0000",
        "zz99 9 0 1 5.0000",
    ]
    load_batch(shop, "b2")
    assert totals(shop) == EXPECTED_TOTALS


def test_batch_can_be_loaded_month_by_month(shop):
    load_batch(shop, "b2", months=[FEBRUARY])
    load_batch(shop, "b2", months=[JANUARY])
    assert totals(shop) == EXPECTED_TOTALS


def test_totals_can_be_recomputed_by_customer_prefix(shop):
    load_batch(shop, "b2", skip_totals=True)
    Ledger(shop).recount("aa")
    assert totals(shop) == EXPECTED_TOTALS[:3]
    Ledger(shop).recount()
    assert totals(shop) == EXPECTED_TOTALS


def test_invalid_batch_is_rejected_before_any_write(spark, shop):
    load_to_bronze(
        shop,
        {**SECOND_BATCH, "transactions": [("", "aa01", "1", "1", "1")]},
        "undated",
        day=3,
    )
    shop.table(CUSTOMERS.bronze).append(
        create_df(spark, CUSTOMERS.bronze.columns, [make_audit_values("partial")])
    )
    files_before = data_files(f"{shop.root}/silver")
    for batch_id, months, status, reason in [
        ("unheard of", [], "incomplete", "articles, customers, transactions"),
        ("partial", [], "incomplete", "articles, transactions"),
        ("undated", [], "no_months", "no dated purchase line"),
        ("b2", [JANUARY, date(2020, 3, 1)], "absent_month", "2020-03-01"),
        ("b2", [date(2020, 1, 20)], "absent_month", "2020-01-20"),
    ]:
        with pytest.raises(LoadRejectedError, match=reason) as exc_info:
            load_batch(shop, batch_id, months)
        assert exc_info.value.status == status
    assert data_files(f"{shop.root}/silver") == files_before


def run_interrupted_load(warehouse, monkeypatch, table_class, method_name) -> None:
    """Load batch b2, injecting a failure at the first call to the given write method."""

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table_class, method_name, raise_interrupted)
        load_batch(warehouse, "b2")


def test_new_batch_interrupted_before_totals_merge_is_counted_once(shop, monkeypatch):
    run_interrupted_load(shop, monkeypatch, BucketedTable, "merge")
    assert load_batch(shop, "b2").replayed == ["b2"]
    assert totals(shop) == EXPECTED_TOTALS


@pytest.mark.parametrize(
    ("table_class", "write"),
    [(Table, "replace"), (BucketedTable, "merge"), (Table, "clear")],
)
def test_interrupted_correction_deletes_obsolete_pairs_on_retry(
    shop, monkeypatch, table_class, write
):
    load_batch(shop, "b2")
    load_to_bronze(shop, SECOND_BATCH_WITHOUT_FEBRUARY, "b2", day=3)
    run_interrupted_load(shop, monkeypatch, table_class, write)
    load_batch(shop, "b2")
    assert totals(shop) == EXPECTED_TOTALS_WITHOUT_FEBRUARY
    assert Ledger(shop).pending.read().isEmpty()


def test_totals_match_fact_table_after_random_corrections_partial_loads_and_skips(
    spark, warehouse
):
    rng, ledger, expected_lines, stale_batches = Random(0), Ledger(warehouse), [], set()

    def make_random_line(batch_id: str) -> dict:
        choices = [(JANUARY, FEBRUARY, None), ("a", "b", None), (1, 2, 3), (1, 2, None)]
        return line(*map(rng.choice, choices), **make_audit_values(batch_id))

    for _ in range(12):
        batch_ids, months = rng.sample("xyz", rng.randint(1, 2)), rng.choice(
            [None, None, [JANUARY]]
        )
        lines = [
            make_random_line(batch_id)
            for batch_id in batch_ids
            for _ in range(rng.randrange(6))
        ]
        replaced_months = months or [JANUARY, FEBRUARY]
        expected_lines = [
            row
            for row in expected_lines
            if row["batch_id"] not in batch_ids or row["t_dat"] not in replaced_months
        ]
        expected_lines += [row for row in lines if row["t_dat"] in replaced_months]
        if rng.random() < 0.3:
            ledger.write_fact(sales(spark, lines), batch_ids, months)
            stale_batches.update(batch_ids)
        else:
            ledger.load(sales(spark, lines), batch_ids, months)
            stale_batches.difference_update(batch_ids)
        if not stale_batches:
            assert format_rows(ledger.totals.read()) == format_rows(
                pair_totals(sales(spark, expected_lines)).drop("priced_cnt")
            )
    ledger.load(sales(spark, expected_lines), sorted(stale_batches))
    assert format_rows(ledger.totals.read()) == format_rows(
        pair_totals(sales(spark, expected_lines)).drop("priced_cnt")
    )
    assert format_rows(ledger.fact.read()) == format_rows(
        sales(spark, expected_lines).drop("sale_month")
    )


def test_merged_averages_ignore_null_prices(spark, warehouse):
    prices = {"b1": [10, None, None], "b2": [None, 3, None]}
    lines = [
        line(JANUARY, "c", n, price, **make_audit_values(batch_id))
        for batch_id in prices
        for n, price in enumerate(prices[batch_id])
    ]
    for batch_id in prices:
        Ledger(warehouse).load(sales(spark, lines), [batch_id])
    assert format_rows(
        StoredStarSchema(warehouse).totals,
        "article_id",
        "purchase_cnt",
        "total_revenue",
        "avg_price",
    ) == [
        "0 2 10.0000 10.0000",
        "1 2 3.0000 3.0000",
        "2 2 None None",
    ]


def test_upsert_keeps_latest_version_regardless_of_arrival_order(spark, tmp_path):
    versions = [
        {"age": 90, **make_audit_values("z", day=1)},
        {"age": 30, **make_audit_values("a", day=2)},
        {"fn": 0, **make_audit_values("b", day=2)},
    ]
    for index, arrival_order in enumerate(permutations(versions)):
        warehouse = Warehouse(spark, str(tmp_path / str(index)))
        for version in arrival_order:
            upsert_customers(
                warehouse,
                create_df(
                    spark, CUSTOMERS.bronze.columns, [{"customer_id": "c", **version}]
                ),
            )
        assert format_rows(
            StoredStarSchema(warehouse).customers, "fn", "age", "age_band"
        ) == ["0 None unknown"]


def test_extend_calendar_adds_only_missing_dates_and_keeps_gaps_between_batches(
    spark, warehouse
):
    for first_day, last_day in [(1, 3), (2, 4), (7, 7)]:
        calendar_table = extend_calendar(
            warehouse,
            transactions(
                spark, [line(date(2020, 1, first_day)), line(date(2020, 1, last_day))]
            ),
        )
    assert format_rows(calendar_table.read(), "date_day_of_month") == list("12347")


def test_empty_month_list_plans_every_month_in_order(spark):
    plan_df = plan_month_loads(
        transactions(spark, [line("2020-02-29"), line("2020-01-05"), line(None)]), []
    )
    assert format_rows(plan_df) == [
        "b1 2020-01-01 1 process 1",
        "b1 2020-02-01 1 process 2",
    ]


def test_batch_with_only_null_dates_preserves_existing_rows(spark, shop, caplog):
    assert load_fact(shop, transactions(spark, [line(None)])) == []
    assert "refused batch 'b1'" in caplog.text
    assert StoredStarSchema(shop).sales.count() == 5


def test_backlog_load_is_independent_of_pass_count(spark, datasets, tmp_path):
    dataset = Dataset(spark, datasets["odd"])
    bulk_warehouse, incremental_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at_once", "one_by_one")
    )
    report_df = load_backlog(bulk_warehouse, dataset)
    load_backlog(incremental_warehouse, dataset, passes=100)
    assert content(bulk_warehouse) == content(incremental_warehouse)

    stored_counts = dict(
        storage_report(bulk_warehouse).select("table_name", "rows_from_files").collect()
    )
    reported_counts_df = report_df.orderBy("load_no").select(
        "article_rows", "customer_rows", "date_rows", "fact_rows", "pair_rows"
    )
    assert reported_counts_df.tail(1) == [
        tuple(stored_counts[spec.name] for spec in SILVER_TABLES)
    ]


def test_backfill_matches_incremental_loads(shop):
    load_batch(shop, "b2")
    expected = content(shop)
    backfill(shop)
    assert content(shop) == expected


def test_dimension_emptied_by_interrupted_swap_blocks_loads_until_backfill(
    spark, stocked_shop, tmp_path
):
    def ignore_customer_partitions(directory: str, names: list[str]) -> list[str]:
        return [
            name
            for name in names
            if directory.endswith("dim_customer") and name.startswith("part_all=")
        ]

    corrupt_warehouse = Warehouse(
        spark,
        str(
            shutil.copytree(
                stocked_shop.root, tmp_path / "copy", ignore=ignore_customer_partitions
            )
        ),
    )
    files_before = data_files(corrupt_warehouse.root)
    with pytest.raises(CorruptTableError, match="dim_customer"):
        load_batch(corrupt_warehouse, "b2")
    assert data_files(corrupt_warehouse.root) == files_before
    backfill(corrupt_warehouse)
    assert format_rows(corrupt_warehouse.table(DIM_CUSTOMER).read(), "customer_id") == [
        "aa01",
        "ab02",
    ]


@pytest.mark.parametrize(
    ("step", "figure"),
    [
        ("silver.upsert_articles", "article_rows"),
        ("silver.upsert_customers", "customer_rows"),
        ("silver.extend_calendar", "date_rows"),
        ("ledger.Ledger.update_totals", "pair_rows"),
    ],
)
def test_load_report_shows_zero_rows_for_unwritten_table(
    warehouse, stocked_shop, monkeypatch, step, figure
):
    monkeypatch.setattr(f"tillhouse.jobs.{step}", lambda *args: None)
    last_load = load_backlog(warehouse, stocked_shop).filter("load_no = 2").first()
    assert [name for name, value in last_load.asDict().items() if value == 0] == [
        figure
    ]


def test_skipped_totals_are_repaired_once(shop):
    load_batch(shop, "b2", skip_totals=True)
    assert format_rows(Ledger(shop).repair(1)) == [
        "a 0 0 2 3 7 210.0508",
        "z 1 0 0 1 1 5.0000",
    ]
    files_before = data_files(shop.root)
    Ledger(shop).catch_up()
    assert (
        format_rows(Ledger(shop).totals.read()) == EXPECTED_TOTALS
        and data_files(shop.root) == files_before
    )


def test_batch_months_includes_batches_with_only_null_dates(spark):
    lines = [
        line("2020-02-29"),
        line("2020-02-01"),
        line("2020-01-05"),
        line(None),
        line(None, batch_id="undated"),
    ]
    assert batch_months(transactions(spark, lines)) == {
        "b1": [date(2020, 1, 1), date(2020, 2, 1)],
        "undated": [],
    }
