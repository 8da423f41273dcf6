"""Tests for reading raw CSV files and loading them into bronze. Invalid and malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest

from tests.shop import (
    FIRST_BATCH,
    SECOND_BATCH,
    SECOND_BATCH_WITHOUT_FEBRUARY,
    write_delivery,
    load_to_bronze,
)
from tests.support import format_rows, assert_same_rows, data_files, create_df
from tillhouse.errors import LoadRejectedError
from tillhouse.jobs.bronze import Delivery, build_deliveries, load_deliveries
from tillhouse.model import CUSTOMERS, TRANSACTIONS
from tillhouse.sources.csv_files import RawArea

DAY = date(2021, 3, 1)


def test_casts_types_and_adds_audit_columns(shop):
    assert format_rows(shop.bronze(CUSTOMERS)) == [
        "aa01 0 1 ACTIVE None 25 None 2021-03-02 00:00:00 customers.csv b2",
        "aa01 1 1 ACTIVE None 24 None 2021-03-01 00:00:00 customers.csv b1",
        "ab02 None None None None None None 2021-03-01 00:00:00 customers.csv b1",
    ]
    assert format_rows(shop.bronze(TRANSACTIONS, ["b1"]), "t_dat", "price") == [
        "2019-02-01 10.0000",
        "2020-01-15 0.0508",
        "2020-01-15 50.0000",
        "2020-01-15 50.0000",
        "2020-01-31 40.0000",
        "None 99.0000",
    ]


def test_reload_overwrites_only_its_own_batch_partition(shop):
    def list_first_batch_files() -> dict:
        return {
            path: mtime
            for path, mtime in data_files(f"{shop.root}/bronze").items()
            if "batch_id=b1" in path
        }

    files_before = list_first_batch_files()
    for _ in range(2):
        load_to_bronze(shop, SECOND_BATCH_WITHOUT_FEBRUARY, "b2", day=3)
        assert format_rows(shop.bronze(TRANSACTIONS, ["b2"]), "t_dat") == ["2020-01-20"]
    assert list_first_batch_files() == files_before


@pytest.mark.parametrize(
    ("records", "status", "culprit"),
    [
        (
            {**SECOND_BATCH, "articles": [("x", "", "")]},
            "invalid_value",
            "articles.csv",
        ),
        (
            {**SECOND_BATCH, "transactions": [("2020-09", "", "", "", "")]},
            "invalid_value",
            "transactions_train.csv",
        ),
        (
            {name: SECOND_BATCH[name] for name in ("articles", "transactions")},
            "missing_file",
            "customers.csv",
        ),
    ],
)
def test_rejected_delivery_leaves_existing_batch_unchanged(
    shop, records, status, culprit
):
    files_before = data_files(f"{shop.root}/bronze")
    with pytest.raises(LoadRejectedError, match=culprit) as exc_info:
        load_to_bronze(shop, records, "b2", day=3)
    assert exc_info.value.status == status
    assert data_files(f"{shop.root}/bronze") == files_before


def test_rejected_delivery_does_not_block_other_deliveries(spark, warehouse):
    write_delivery(warehouse, {"articles": FIRST_BATCH["articles"]}, DAY)
    raw = write_delivery(warehouse, SECOND_BATCH, date(2021, 3, 2))
    load_result = load_deliveries(warehouse, raw, build_deliveries(raw.load_dates()))
    assert format_rows(load_result.report(spark).filter("source = 'articles'")) == [
        "2021-03-01 20210301 articles missing_file 3 0 0",
        "2021-03-02 20210302 articles loaded 1 0 1",
    ]


def test_rejects_duplicate_batch_ids(warehouse):
    deliveries = [
        Delivery(date(2021, 3, day), "same", datetime(2021, 3, day)) for day in (1, 2)
    ]
    with pytest.raises(ValueError, match="share a batch id"):
        load_deliveries(
            warehouse, write_delivery(warehouse, FIRST_BATCH, DAY), deliveries
        )


def test_maps_columns_by_position_ignoring_header(spark, tmp_path):
    raw = RawArea(spark, str(tmp_path))
    folder = Path(raw.folder(TRANSACTIONS).path) / f"load_date={DAY}"
    folder.mkdir(parents=True)
    (folder / TRANSACTIONS.file_name).write_bytes(
        b'price,t_dat\r\na,"x, ""y""", c ,d\\,e,extra\r\n\r\nshort,""'
    )
    assert raw.read(TRANSACTIONS, [DAY]).collect() == [
        ("a", 'x, "y"', " c ", "d\\", "e", DAY),
        ("short", None, None, None, None, DAY),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng, fragments = Random(0), [
        *'a ,"\\#\t\r\n\0é😀\N{BYTE ORDER MARK}',
        '""',
        "\r\n",
        "null",
    ]
    records = [
        {
            name: "".join(rng.choices(fragments, k=rng.randrange(5))) or None
            for name in TRANSACTIONS.columns
        }
        for _ in range(2000)
    ]
    columns = {**TRANSACTIONS.text_columns, "load_date": "date"}
    input_df = create_df(
        spark, columns, [{**record, "load_date": DAY} for record in [*records, {}]]
    )
    raw = RawArea(spark, str(tmp_path), multiline=True)
    raw.export(TRANSACTIONS, input_df)
    assert_same_rows(raw.read(TRANSACTIONS, [DAY]).collect(), input_df.collect())


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_last_field_excludes_line_ending(spark, tmp_path, multiline, line_end):
    folder = tmp_path / CUSTOMERS.folder / f"load_date={DAY}"
    folder.mkdir(parents=True)
    lines = [",".join(CUSTOMERS.columns), "a,,,,,,0123", 'b,,,,,,"0456"', "c,,,,,,", ""]
    (folder / CUSTOMERS.file_name).write_bytes(line_end.join(lines).encode())
    raw_df = RawArea(spark, str(tmp_path), multiline).read(CUSTOMERS, [DAY])
    assert sorted(raw_df.select("customer_id", "postal_code").collect()) == [
        ("a", "0123"),
        ("b", "0456"),
        ("c", None),
    ]
