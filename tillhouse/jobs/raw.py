"""Landing: copy new or changed CSV uploads as-is into the raw zone, partitioned by load date."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    input_file_name,
    lit,
    regexp_replace,
    substring_index,
    xxhash64,
)

from tillhouse.errors import LoadRejectedError
from tillhouse.model import SOURCES, Source, TableSpec
from tillhouse.operators.keyed import latest_per_key, upsert_by_key, union_by_name
from tillhouse.operators.sizing import ensure_parallelism
from tillhouse.plans.offers import (
    REQUIRED_FILE_NAMES,
    UPLOAD_ORDER,
    landing_report,
    case_by_source,
    filter_required_files,
    with_checksums,
    with_object_path,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.file_copy import store_files, with_file_checksums
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.warehouse import Warehouse

CHECKSUMS = TableSpec(
    "landing.checksums",
    {"object_path": "string", "content_md5": "string", "size_bytes": "bigint"},
    key=("object_path",),
    description="The checksum of every file in the raw area.",
)

_BLANK_RECORD_PATTERN = r"[\r\n] *+[\x00-\x20&&[^\r\n]]++(?![^\r\n])"


def feed_root(root: str, feed_id: int) -> str:
    """Return the path of a feed's raw zone under ``root``."""
    return f"{root}/raw/{feed_id}"


def land_uploads(offers: DataFrame, root: str) -> DataFrame:
    """Land uploads that have an inline ``content`` column. Returns one row per upload of a required file."""
    return _land_files(with_checksums(with_object_path(offers)), root)


def land_folder(
    spark: SparkSession, folder: str, root: str, feed_id: int, load_date: date
) -> DataFrame:
    """Land the three required files, of any size, from a folder that executors can read. Returns one row per file.

    Raises ``LoadRejectedError`` without landing anything if a file is missing.
    """
    source_dir = Location(spark, folder)
    if missing_files := [
        name for name in REQUIRED_FILE_NAMES if not (source_dir / name).exists()
    ]:
        raise LoadRejectedError(
            "missing_file",
            f"refused the delivery in {folder}: it lacks {', '.join(missing_files)}",
        )
    file_listing = spark.read.format("binaryFile").load(
        [(source_dir / name).physical() for name in REQUIRED_FILE_NAMES]
    )
    uploads = file_listing.select(
        xxhash64("path").alias("upload_id"),
        lit(feed_id).alias("feed_id"),
        lit(load_date).alias("load_date"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("offered_at"),
        col("path").alias("source_address"),
        col("length").alias("size_bytes"),
    )
    return _land_files(with_file_checksums(with_object_path(uploads)), root)


def read_uploads(offers: DataFrame) -> DataFrame:
    """Parse uploaded files into one row per record, with ``upload_id``, ``file_name`` and string ``fields``.

    The files are staged in a temporary raw zone, named by upload ID, and parsed with the same reader as regular loads.
    """
    spark = offers.sparkSession
    raw_area = RawArea(spark, scratch_folder(spark, "offers"))
    folder = case_by_source(lambda source: lit(source.folder))
    path = format_string(
        "%s/load_date=%s/%d", folder, col("load_date").cast("string"), "upload_id"
    )
    # The reader skips lines with no visible characters, but a blank header or a lone tab must still count as a line.
    content = concat(lit("#"), regexp_replace("content", _BLANK_RECORD_PATTERN, "$0,"))
    files = filter_required_files(offers).select(
        path.alias("object_path"), content.alias("content")
    )
    store_files(ensure_parallelism(files), Location(spark, raw_area.root).physical())

    def read_records(source: Source) -> DataFrame:
        return raw_area.read(source, raw_area.load_dates()).select(
            substring_index(input_file_name(), "/", -1)
            .try_cast("bigint")
            .alias("upload_id"),
            lit(source.file_name).alias("file_name"),
            array(*source.columns).alias("fields"),
        )

    return union_by_name(map(read_records, SOURCES))


def _land_files(offers: DataFrame, root: str) -> DataFrame:
    """Detect changes by checksum, then re-read content only for the files that need to be written."""
    warehouse = Warehouse(offers.sparkSession, root)
    stored_checksums = (
        warehouse.table(CHECKSUMS)
        .read()
        .select("object_path", col("content_md5").alias("stored_md5"))
    )
    upload_metadata = materialize(
        offers.select(*UPLOAD_ORDER, *CHECKSUMS.columns).join(
            stored_checksums, "object_path", "left"
        )
    )
    latest_uploads = materialize(
        latest_per_key(upload_metadata, CHECKSUMS.key, UPLOAD_ORDER)
    )
    changed = latest_uploads.filter(~col("content_md5").eqNullSafe(col("stored_md5")))
    report, _ = run_concurrently(
        warehouse.spark,
        partial(landing_report, upload_metadata, latest_uploads),
        partial(_store, warehouse, offers, changed),
    )
    return report


def _store(warehouse: Warehouse, offers: DataFrame, changed: DataFrame) -> None:
    checksums = warehouse.table(CHECKSUMS)
    checksums.create()
    if checksums.has_partitions() and not changed.dropna(subset="stored_md5").isEmpty():
        # Delete the old checksums first, so an interrupted run cannot leave a stale checksum for an overwritten file.
        checksums.replace(checksums.read().join(changed, "object_path", "left_anti"))
    changed_files = offers.join(changed.select("upload_id"), "upload_id", "left_semi")
    store_files(
        ensure_parallelism(changed_files),
        Location(warehouse.spark, warehouse.root).physical(),
    )
    checksums.replace(
        upsert_by_key(checksums.read(), CHECKSUMS.conform(changed), CHECKSUMS.key)
    )
