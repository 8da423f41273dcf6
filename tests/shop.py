"""Two synthetic retail batches, small enough that every expected value can be verified by hand."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from tillhouse.jobs.bronze import load_delivery
from tillhouse.model import SOURCES
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.warehouse import Warehouse

Records = Mapping[str, Iterable[Sequence[str]]]

# Columns populated by the records below. All other columns are left empty.
POPULATED_COLUMNS = {
    "articles": ["article_id", "product_group_name", "index_name"],
    "customers": ["customer_id", "fn", "active", "club_member_status", "age"],
    "transactions": ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"],
}

FIRST_BATCH = {
    "articles": [
        ("0000000001", "Upper", "Ladieswear"),
        ("2", "Shoes", "Menswear"),
        ("3", "", "Baby Sizes 50-98"),
    ],
    "customers": [("aa01", "1.0", "1.0", "ACTIVE", "24"), ("ab02", "", "", "", "")],
    "transactions": [
        ("2019-02-01", "ab02", "3", "10", "1"),
        ("2020-01-15", "aa01", "1", "50", "1"),
        ("2020-01-15", "aa01", "1", "50", "1"),
        ("2020-01-15", "ab02", "3", "0.050830", "1"),
        ("2020-01-31", "aa01", "2", "40", "2"),
        ("", "aa01", "1", "99", "1"),
    ],
}
# A late-arriving January sale, a sale with no matching dimension rows, and a leap-day sale that brings
# customer aa01 to exactly 5 sales lines and 200 in revenue.
SECOND_BATCH = {
    "articles": [("2", "Footwear", "Men Shoes")],
    "customers": [("aa01", "0", "1", "ACTIVE", "25.0")],
    "transactions": [
        ("2020-01-20", "aa01", "2", "30", "2"),
        ("2020-02-10", "zz99", "9", "5", "1"),
        ("2020-02-29", "aa01", "1", "30", "2"),
    ],
}
SECOND_BATCH_WITHOUT_FEBRUARY = {
    **SECOND_BATCH,
    "transactions": SECOND_BATCH["transactions"][:1],
}

EXPECTED_TOTALS = [
    "aa01 1 2020-01-15 2020-02-29 3 130.0000 43.3333",
    "aa01 2 2020-01-20 2020-01-31 2 70.0000 35.0000",
    "ab02 3 2019-02-01 2020-01-15 2 10.0508 5.0254",
    "zz99 9 2020-02-10 2020-02-10 1 5.0000 5.0000",
]
EXPECTED_TOTALS_WITHOUT_FEBRUARY = [
    "aa01 1 2020-01-15 2020-01-15 2 100.0000 50.0000",
    *EXPECTED_TOTALS[1:3],
]

EXPECTED_MARTS = {
    "mart.sales_daily_channel": [
        "2019-02-01 1 10.0000 1 1 10.0000",
        "2020-01-15 1 100.0508 3 2 33.3503",
        "2020-01-20 2 30.0000 1 1 30.0000",
        "2020-01-31 2 40.0000 1 1 40.0000",
        "2020-02-10 1 5.0000 1 1 5.0000",
        "2020-02-29 2 30.0000 1 1 30.0000",
    ],
    "mart.sales_monthly_category": [
        "2019-02-01 None 10.0000 1 1 1",
        "2020-01-01 Footwear 70.0000 2 1 1",
        "2020-01-01 None 0.0508 1 1 1",
        "2020-01-01 Upper 100.0000 2 1 1",
        "2020-02-01 Upper 30.0000 1 1 1",
    ],
    "mart.customer_segment_monthly": [
        "2019-02-01 unknown 10.0000 1 1 10.0000 10.0000",
        "2020-01-01 ACTIVE 170.0000 1 4 170.0000 42.5000",
        "2020-01-01 unknown 0.0508 1 1 0.0508 0.0508",
        "2020-02-01 ACTIVE 30.0000 1 1 30.0000 30.0000",
    ],
    "mart.repeat_purchase_category": [
        "Footwear 1 1 2.0000 70.0000",
        "None 1 1 2.0000 10.0508",
        "Upper 1 1 3.0000 130.0000",
    ],
    "mart.customer_rfm_monthly": [
        "aa01 2020-01-31 0 4 170.0000 Loyal",
        "aa01 2020-02-29 0 5 200.0000 Champions",
        "ab02 2019-02-28 27 1 10.0000 Lost",
        "ab02 2020-01-31 16 2 10.0508 Lost",
        "ab02 2020-02-29 45 1 0.0508 Lost",
        "zz99 2020-02-29 19 1 5.0000 Lost",
    ],
}


def write_csv_files(records: Records, folder_template: str) -> None:
    """Write one CSV file per source in ``records``, into the folder given by formatting the template with ``source``."""
    for source in (source for source in SOURCES if source.name in records):
        folder = Path(folder_template.format(source=source))
        folder.mkdir(parents=True, exist_ok=True)
        with (folder / source.file_name).open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, source.columns)
            writer.writeheader()
            writer.writerows(
                dict(zip(POPULATED_COLUMNS[source.name], record, strict=True))
                for record in records[source.name]
            )


def write_delivery(warehouse: Warehouse, records: Records, load_date: date) -> RawArea:
    """Write a delivery's CSV files to the warehouse's raw area and return that area."""
    raw = RawArea(warehouse.spark, f"{warehouse.root}/raw/1")
    write_csv_files(records, f"{raw.root}/{{source.folder}}/load_date={load_date}")
    return raw


def load_to_bronze(
    warehouse: Warehouse, records: Records, batch_id: str, day: int
) -> None:
    """Write the records as a delivery on the given day of March 2021 and load them into bronze as one batch."""
    load_date = date(2021, 3, day)
    load_delivery(
        warehouse,
        write_delivery(warehouse, records, load_date),
        load_date,
        batch_id,
        datetime(2021, 3, day),
    )
