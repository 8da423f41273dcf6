"""Tests for landing uploaded files in the raw zone. All file contents are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest

from tests.shop import FIRST_BATCH, SECOND_BATCH, write_csv_files
from tests.support import format_rows, data_files, create_df
from tillhouse.errors import LoadRejectedError
from tillhouse.jobs import raw
from tillhouse.jobs.raw import CHECKSUMS, feed_root, land_folder, land_uploads
from tillhouse.model import SOURCES, TRANSACTIONS
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.dataset import UPLOAD_COLUMNS
from tillhouse.sources.warehouse import Warehouse

DAY = date(2021, 1, 4)
ARTICLES_PATH = "raw/{}/articles/load_date=2021-01-04/articles.csv"


def offers(spark, *feeds_and_contents):
    common_fields = {
        "load_date": DAY,
        "file_name": "articles.csv",
        "offered_at": datetime(2021, 1, 4),
    }
    rows = [
        {
            **common_fields,
            "upload_id": upload_id,
            "feed_id": feed_id,
            "content": content,
        }
        for upload_id, (feed_id, content) in enumerate(feeds_and_contents)
    ]
    return create_df(spark, UPLOAD_COLUMNS, rows)


def test_files_are_stored_byte_for_byte_with_checksums(spark, tmp_path):
    contents = ["", "\N{BYTE ORDER MARK}a,b\r\n1,2", "é\r\r\n\n", "\0"]
    land_uploads(offers(spark, *enumerate(contents)), str(tmp_path))
    expected_files = {
        ARTICLES_PATH.format(feed_id): content.encode()
        for feed_id, content in enumerate(contents)
    }
    assert {
        f"raw/{path}": (tmp_path / "raw" / path).read_bytes()
        for path in data_files(tmp_path / "raw")
    } == expected_files
    checksums_df = Warehouse(spark, str(tmp_path)).table(CHECKSUMS).read()
    expected_checksums = {
        (path, hashlib.md5(data).hexdigest(), len(data))
        for path, data in expected_files.items()
    }
    assert set(checksums_df.collect()) == expected_checksums


def test_each_upload_is_compared_with_previous_upload(spark, tmp_path):
    report_df = land_uploads(
        offers(spark, (1, "a"), (1, "a"), (1, "b"), (1, "a")), str(tmp_path)
    )
    expected = ["0 new False", "1 unchanged False", "2 changed False", "3 changed True"]
    assert format_rows(report_df, "upload_id", "action", "is_current") == expected


def test_subsequent_run_writes_only_new_and_changed_files(spark, tmp_path):
    land_uploads(offers(spark, (1, "a"), (2, "a"), (3, "a")), str(tmp_path))
    files_before = data_files(tmp_path / "raw")
    report_df = land_uploads(offers(spark, (1, "a"), (2, "b"), (4, "a")), str(tmp_path))
    assert format_rows(report_df, "upload_id", "action") == [
        "0 unchanged",
        "1 changed",
        "2 new",
    ]
    written_feeds = {
        path.partition("/")[0]
        for path, _ in data_files(tmp_path / "raw").items() - files_before.items()
    }
    assert written_feeds == {"2", "4"}
    assert Warehouse(spark, str(tmp_path)).table(CHECKSUMS).read().count() == 4


def test_failure_after_overwrite_invalidates_stale_checksum(
    spark, tmp_path, monkeypatch
):
    land_uploads(offers(spark, (1, "old")), str(tmp_path))

    def store_then_fail(*args, original_store=raw.store_files):
        original_store(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(raw, "store_files", store_then_fail)
        land_uploads(offers(spark, (1, "new")), str(tmp_path))
    land_uploads(offers(spark, (1, "old")), str(tmp_path))
    assert (tmp_path / ARTICLES_PATH.format(1)).read_text() == "old"


def test_land_folder_writes_to_bronze_source_path(spark, warehouse, tmp_path):
    inbox = tmp_path / "in box"
    write_csv_files(FIRST_BATCH, str(inbox))
    assert (
        format_rows(land_folder(spark, str(inbox), warehouse.root, 7, DAY), "action")
        == ["new"] * 3
    )
    write_csv_files({"transactions": SECOND_BATCH["transactions"]}, str(inbox))
    assert (
        format_rows(land_folder(spark, str(inbox), warehouse.root, 7, DAY), "action")
        == ["changed"] + ["unchanged"] * 2
    )

    raw_area = RawArea(spark, feed_root(warehouse.root, 7))
    assert raw_area.load_dates() == [DAY]
    assert (
        sorted(raw_area.read(TRANSACTIONS, [DAY]).drop("load_date").collect())
        == SECOND_BATCH["transactions"]
    )
    expected_sizes = [
        f"{DAY} {source.file_name} {(inbox / source.file_name).stat().st_size}"
        for source in SOURCES
    ]
    assert (
        format_rows(raw_area.files(), "load_date", "file_name", "size_bytes")
        == expected_sizes
    )


def test_land_uploads_supports_viewfs_mount_table(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./lake", tmp_path.as_uri()
    )
    land_uploads(offers(spark, (1, "a")), "viewfs://shop/lake/main")
    assert (tmp_path / "main" / ARTICLES_PATH.format(1)).read_text() == "a"


def test_land_folder_writes_nothing_when_files_are_missing(spark, tmp_path):
    write_csv_files({"articles": FIRST_BATCH["articles"]}, str(tmp_path / "inbox"))
    with pytest.raises(
        LoadRejectedError, match="customers.csv, transactions_train.csv"
    ):
        land_folder(spark, str(tmp_path / "inbox"), str(tmp_path / "lake"), 1, DAY)
    assert not (tmp_path / "lake").exists()
