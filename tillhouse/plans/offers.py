"""Landing paths, change detection, CSV parsing and header validation for files uploaded by feeds (``offers``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    forall,
    from_csv,
    inline,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillhouse.model import SOURCES, Source, to_ddl
from tillhouse.operators.ordered import max_group_size, with_previous_value
from tillhouse.operators.sizing import ensure_parallelism
from tillhouse.sources.csv_files import CSV_OPTIONS

REQUIRED_FILE_NAMES = [source.file_name for source in SOURCES]
UPLOAD_ORDER = ("offered_at", "upload_id")


def filter_required_files(offers: DataFrame) -> DataFrame:
    """Keep the uploads whose file name exactly matches one of the three required names."""
    return offers.filter(col("file_name").isin(REQUIRED_FILE_NAMES))


def with_checksums(offers: DataFrame) -> DataFrame:
    """Add ``content_md5`` and ``size_bytes``, computed from each upload's ``content``."""
    return offers.withColumns(
        {
            "content_md5": md5("content"),
            "size_bytes": octet_length("content").cast("long"),
        }
    )


def with_object_path(offers: DataFrame) -> DataFrame:
    """Keep the required files and add their ``object_path``, relative to the storage root."""
    folder = case_by_source(lambda source: lit(source.folder))
    date_partition = concat(lit("load_date="), col("load_date").cast("string"))
    path = concat_ws(
        "/",
        lit("raw"),
        col("feed_id").cast("string"),
        folder,
        date_partition,
        "file_name",
    )
    return filter_required_files(offers).withColumn("object_path", path)


def landing_report(offers: DataFrame, current_uploads: DataFrame) -> DataFrame:
    """Report each upload's ``action`` (new, unchanged or changed) and whether it is in ``current_uploads``.

    Each checksum is compared with the previous upload to the same path, or with ``stored_md5`` for the first upload.
    """
    path_key = ["object_path"]
    lagged = with_previous_value(
        offers,
        path_key,
        UPLOAD_ORDER,
        "content_md5",
        "previous_md5",
        max_group_size(offers, path_key),
    )
    baseline_md5 = coalesce("previous_md5", "stored_md5")
    action = (
        when(baseline_md5.isNull(), "new")
        .when(baseline_md5 == col("content_md5"), "unchanged")
        .otherwise("changed")
    )
    return lagged.join(
        current_uploads.select("upload_id", lit(True).alias("is_current")),
        "upload_id",
        "left",
    ).select(
        "upload_id",
        "object_path",
        "content_md5",
        "size_bytes",
        action.alias("action"),
        col("is_current").isNotNull().alias("is_current"),
    )


def build_file_manifest(offers: DataFrame) -> DataFrame:
    """Return the upload count and the latest size and checksum, if any, per feed, load date and required file."""
    upload_metadata = struct(*UPLOAD_ORDER, "size_bytes", "content_md5")
    file_summaries = [
        struct(
            lit(name).alias("file_name"),
            count_if(col("file_name") == name).alias("offer_cnt"),
            F.max(when(col("file_name") == name, upload_metadata)).alias("last"),
        )
        for name in REQUIRED_FILE_NAMES
    ]
    is_complete = forall("files", lambda file: file["offer_cnt"] > 0)
    return (
        with_checksums(offers)
        .groupBy("feed_id", "load_date")
        .agg(array(file_summaries).alias("files"))
        .select(
            "feed_id", "load_date", inline("files"), is_complete.alias("is_complete")
        )
        .select(
            "feed_id",
            "load_date",
            "file_name",
            "offer_cnt",
            "last.size_bytes",
            "last.content_md5",
            "is_complete",
        )
    )


def parse_csv_records(offers: DataFrame) -> DataFrame:
    """Parse each required file as CSV with its declared all-string schema, returning one ``fields`` row per record.

    The first line is always treated as the header. Blank lines are skipped.
    """
    # Splitting on a single character avoids regex matching. A CRLF produces a blank line, which is filtered out below.
    all_lines = split(replace("content", lit("\r"), lit("\n")), "\n")
    data_lines = (
        filter_required_files(offers)
        .select(
            "upload_id", "file_name", posexplode(all_lines).alias("line_no", "line")
        )
        .filter((col("line_no") > 0) & (trim("line") != ""))
    )
    records = {
        source.name: _when_source(
            source, from_csv("line", to_ddl(source.text_columns), CSV_OPTIONS)
        )
        for source in SOURCES
    }
    fields = case_by_source(lambda source: array(f"{source.name}.*"))
    return (
        ensure_parallelism(data_lines)
        .withColumns(records)
        .select("upload_id", "file_name", fields.alias("fields"))
    )


def validate_headers(offers: DataFrame) -> DataFrame:
    """Validate each required file's header against the declared columns, which are mapped by position."""
    header = regexp_extract("content", r"\A\uFEFF?([^\r\n]*)", 1)
    header_fields = when(header == "", array()).otherwise(
        split(replace(header, lit('"')), ",")
    )
    headers = filter_required_files(offers).withColumns(
        {
            "names": transform(header_fields, lambda field: lower(trim(field))),
            "declared": case_by_source(
                lambda source: split(lit(",".join(source.columns)), ",")
            ),
        }
    )
    actual_cols = col("names")
    expected_cols = col("declared")
    missing_cols = array_except(expected_cols, actual_cols)
    header_status = (
        when(size(actual_cols) == 0, "empty")
        .when(size(missing_cols) > 0, "missing")
        .when(actual_cols == expected_cols, "ok")
        .when(F.slice(actual_cols, 1, size(expected_cols)) == expected_cols, "extra")
        .otherwise("reordered")
    )
    return headers.select(
        "upload_id",
        "file_name",
        size(actual_cols).alias("name_cnt"),
        missing_cols.alias("missing_columns"),
        header_status.alias("verdict"),
    )


def _when_source(source: Source, value: Column) -> Column:
    return when(col("file_name") == source.file_name, value)


def case_by_source(value_fn: Callable[[Source], Column]) -> Column:
    """Build an expression that evaluates to ``value_fn(source)`` for the source matching the row's ``file_name``."""
    return coalesce(*(_when_source(source, value_fn(source)) for source in SOURCES))
