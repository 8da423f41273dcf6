"""Test table storage: overwrite scope, preservation of unaffected data, and state after failed writes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, lit, raise_error, spark_partition_id, when

from tests.support import format_rows, data_files, create_df, physical_plan, settings
from tillhouse.model import TableSpec
from tillhouse.operators import sizing
from tillhouse.operators.keyed import keep_latest
from tillhouse.sources.catalog import get_catalog_entries, publish
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table, build_file_stats_aggregates
from tillhouse.sources.warehouse import Warehouse

LOG_SPEC = TableSpec(
    "silver.log",
    {"sale_date": "date", "n": "int", "batch_id": "string"},
    unit="batch_id",
    month_of="sale_date",
    description="The shop's log.",
)
PLAIN_SPEC = TableSpec("silver.plain", {"id": "bigint", "version": "int"})
KEYED_SPEC = TableSpec("silver.keyed", PLAIN_SPEC.columns, key=("id",), bucketed=True)
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)

merge_latest_version = partial(keep_latest, keys=["id"], order=["version"])


def create_log_df(spark, *rows):
    return create_df(
        spark,
        LOG_SPEC.columns,
        [dict(zip(LOG_SPEC.columns, row, strict=True)) for row in rows],
    )


def create_versioned_df(spark, first_id, last_id, version):
    return spark.range(first_id, last_id + 1).withColumn("version", lit(version))


@pytest.fixture
def log(spark, warehouse):
    table = warehouse.table(LOG_SPEC)
    table.replace(
        create_log_df(
            spark,
            (JANUARY, 1, "1"),
            (FEBRUARY, 2, "1"),
            (None, 3, "1"),
            (JANUARY, 4, "001"),
        )
    )
    return table


@pytest.mark.parametrize(
    "spec", [LOG_SPEC, PLAIN_SPEC, KEYED_SPEC], ids=lambda spec: spec.name
)
def test_missing_or_new_table_is_empty_with_declared_schema(warehouse, spec):
    table = warehouse.table(spec)
    assert not table.exists() and table.read().isEmpty()
    table.create()
    assert table.exists() and table.read().isEmpty()
    assert (
        table.read().dtypes
        == table.read_as_stored().dtypes
        == list(spec.columns.items())
    )


@pytest.mark.parametrize("spec", [PLAIN_SPEC, KEYED_SPEC], ids=lambda spec: spec.name)
def test_rejects_writes_to_directory_with_unrelated_files(spark, warehouse, spec):
    table = warehouse.table(spec)
    df = create_versioned_df(spark, 1, 1, 1)
    partition_dir = Path(table.location.path) / "part_all=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "thesis.txt").write_text("the only copy")
    for write in (partial(table.replace, df), partial(table.append, df), table.clear):
        with pytest.raises(FileExistsError):
            write()
    assert list(data_files(partition_dir)) == ["thesis.txt"]


def test_batch_overwrite_clears_its_other_months_and_preserves_other_batches(
    spark, log
):
    other_batch_files = data_files(f"{log.location.path}/batch_id=001")
    log.replace(create_log_df(spark, (FEBRUARY, 5, "1")), units=["1"])
    assert format_rows(log.read()) == ["2020-01-01 4 001", "2020-02-01 5 1"]
    assert data_files(f"{log.location.path}/batch_id=001") == other_batch_files
    assert log.months(["1"]) == {JANUARY, FEBRUARY}


def test_single_month_overwrite_preserves_other_partitions(spark, log):
    log.replace(create_log_df(spark, (JANUARY, 5, "1")), units=["1"], months=[JANUARY])
    assert format_rows(log.read(), "n") == ["2", "3", "4", "5"]


def test_read_lists_only_files_in_selected_partitions(log):
    partition_df = log.read(["1"], [JANUARY])
    assert (
        format_rows(partition_df, "n") == ["1"] and len(partition_df.inputFiles()) == 1
    )


def test_arbitrary_strings_round_trip_as_partition_values(spark, warehouse):
    partition_values = ["", " ", "1", "001", "1.0", "null"]
    partition_values += [
        "a/b",
        "../x",
        "a=b%20+",
        "*",
        "[ab]{c}",
        "c:\\",
        "größe",
        "_x",
        "a\nb",
    ]
    table = warehouse.table(LOG_SPEC)
    table.replace(
        create_log_df(
            spark, *((JANUARY, n, value) for n, value in enumerate(partition_values))
        )
    )
    assert table.units() == set(partition_values)
    for n, value in enumerate(partition_values):
        assert table.read([value]).collect() == [(JANUARY, n, value)]


@pytest.mark.parametrize("spec", [PLAIN_SPEC, KEYED_SPEC], ids=lambda spec: spec.name)
def test_failed_overwrite_preserves_rows_and_empty_overwrite_truncates(
    spark, warehouse, spec
):
    table = warehouse.table(spec)
    table.replace(create_versioned_df(spark, 1, 2, 1))
    with pytest.raises(Exception, match="out of luck"):
        table.replace(
            create_versioned_df(
                spark,
                1,
                99,
                when(col("id") == 99, raise_error("out of luck")).otherwise(2),
            )
        )
    assert format_rows(table.read()) == ["1 1", "2 1"]
    table.replace(create_versioned_df(spark, 1, 0, 3))
    assert table.read().isEmpty()


def test_task_retry_does_not_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = create_versioned_df(spark, 1, 1000, 1)
    table = warehouse.table(PLAIN_SPEC)
    table.replace(df.mapInArrow(fail_first_attempt, df.schema))
    assert format_rows(table.read()) == format_rows(df)


def test_merge_shuffles_only_incoming_changes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sizing, "MIN_TASK_BYTES", 1)
    table, plans = warehouse.table(KEYED_SPEC), []

    def merge_and_capture_plan(existing_df, updates_df):
        plans.append(physical_plan(merge_latest_version(existing_df, updates_df)))
        return merge_latest_version(existing_df, updates_df)

    table.replace(create_versioned_df(spark, 1, 100, 2))
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        table.merge(
            create_versioned_df(spark, 91, 110, col("id") % 2 * 3).distinct(),
            merge_and_capture_plan,
        )
    existing_side_plan = plans[0].partition("FileScan")[0]
    assert "Bucketed: true" in plans[0] and "Exchange" not in existing_side_plan
    assert format_rows(table.read().groupBy("version").count()) == [
        "0 5",
        "2 95",
        "3 10",
    ]
    assert len(data_files(table.location.path)) == table.bucket_count() == 8
    assert not [
        entry.name for entry in spark.catalog.listTables() if not entry.isTemporary
    ]


def test_truncated_table_has_no_files_and_accepts_merges(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    table.replace(create_versioned_df(spark, 1, 2, 1))
    table.replace(create_versioned_df(spark, 1, 0, 2))
    assert table.read_as_stored().isEmpty()
    files = data_files(table.location.path)
    table.merge(create_versioned_df(spark, 2, 2, 3), merge_latest_version)
    table.append(create_versioned_df(spark, 3, 3, 3))
    assert not files and format_rows(table.read()) == ["2 3", "3 3"]


def test_growing_table_is_rebucketed_and_recovers_from_interrupted_cleanup(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(KEYED_SPEC)
    table.merge(create_versioned_df(spark, 1, 10, 1), merge_latest_version)
    assert table.bucket_count() == 1
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_empty", lambda *_: None)
        table.merge(create_versioned_df(spark, 6, 100_000, 2), merge_latest_version)
    assert table.bucket_count() > 1
    assert format_rows(table.read().groupBy("version").count()) == ["1 5", "2 99995"]
    table.merge(create_versioned_df(spark, 1, 1, 3), merge_latest_version)
    assert format_rows(table.read_as_stored().groupBy("version").count()) == [
        "1 4",
        "2 99995",
        "3 1",
    ]


def test_storage_stats_match_files_on_disk(spark, warehouse):
    table = warehouse.table(LOG_SPEC)
    assert table.storage_by_month().collect() == [(None, 0, 0, 0)]
    table.replace(
        create_log_df(
            spark,
            (JANUARY, 1, "a"),
            (JANUARY, 2, "a"),
            (JANUARY, 3, "b"),
            (FEBRUARY, 4, "b"),
        )
    )

    def get_size_bytes(month) -> int:
        return sum(
            file.stat().st_size
            for file in Path(table.location.path).glob(f"*/*={month}/*.parquet")
        )

    expected = {
        (JANUARY, 3, 2, get_size_bytes(JANUARY)),
        (FEBRUARY, 1, 1, get_size_bytes(FEBRUARY)),
        (None, 4, 3, get_size_bytes("*")),
    }
    assert set(table.storage_by_month().collect()) == expected


def test_file_split_across_tasks_is_counted_once(spark, warehouse):
    table = warehouse.table(PLAIN_SPEC)
    with settings(
        spark,
        {"parquet.block.size": "8192", "spark.sql.files.maxPartitionBytes": "8192"},
    ):
        table.replace(create_versioned_df(spark, 1, 20_000, 1).coalesce(1))
        assert table.read().groupBy(spark_partition_id()).count().count() > 1
        (size_bytes,) = (
            file.stat().st_size for file in Path(table.location.path).rglob("*.parquet")
        )
        assert table.scan_files().agg(
            count("*"), *build_file_stats_aggregates()
        ).first() == (20_000, 1, size_bytes)


def test_published_table_is_queryable_and_reflects_later_loads(spark, log):
    table_name = publish(log, prefix="follows_")
    assert (
        spark.sql(f"SELECT sum(n) FROM {table_name} WHERE batch_id = '1'").first()[0]
        == 6
    )
    log.replace(
        create_log_df(spark, (JANUARY, 10, "1"), (JANUARY, 20, "2")), units=["1", "2"]
    )
    publish(log, prefix="follows_")
    assert spark.sql(f"SELECT sum(n) FROM {table_name}").first()[0] == 34
    assert spark.catalog.listColumns(table_name)[0].description == "The day of sale."
    assert get_catalog_entries(
        spark, [LOG_SPEC.name, "mart.absent"], prefix="follows_"
    ).collect() == [
        (
            LOG_SPEC.name,
            True,
            ["sale_date date", "n int"],
            ["batch_id", "part_month"],
            LOG_SPEC.description,
        ),
        ("mart.absent", False, None, None, None),
    ]
    spark.sql("DROP DATABASE follows_silver CASCADE")
    assert log.read().count() == 3


def test_published_bucketed_table_exposes_only_declared_columns_as_it_grows(
    spark, warehouse
):
    table = replace(
        warehouse.table(KEYED_SPEC), after_write=partial(publish, prefix="grows_")
    )
    for row_count in (0, 10, 100_000):
        table.replace(create_versioned_df(spark, 1, row_count, 1))
        published_df = spark.table(f"grows_{KEYED_SPEC.name}")
        assert (published_df.columns, published_df.count()) == (
            list(KEYED_SPEC.columns),
            row_count,
        )


def test_publish_rejects_name_registered_to_another_table(spark, log, tmp_path):
    table_name = publish(log, prefix="taken_")
    with pytest.raises(ValueError, match="another table"):
        publish(
            Warehouse(spark, str(tmp_path / "other")).table(LOG_SPEC), prefix="taken_"
        )
    assert spark.table(table_name).count() == 4


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
