"""Pre-load validation of a feed's uploaded files against the landing, header and data type rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, when, zeroifnull

from tillhouse.model import SOURCES, Source
from tillhouse.operators.keyed import latest_per_key, union_by_name
from tillhouse.plans.bronze import has_invalid_value
from tillhouse.plans.offers import (
    UPLOAD_ORDER,
    parse_csv_records,
    validate_headers,
    case_by_source,
)

_DELIVERY_KEY = ("feed_id", "load_date")
# Header statuses for which every declared column is in its expected position.
_ACCEPTED_HEADER_STATUSES = ("ok", "extra")


def delivery_readiness(offers: DataFrame) -> DataFrame:
    """Validate the latest upload of each file, returning error counts and a ``status`` per feed and load date.

    The status is the first that applies: ``missing_file`` (including a file with no records), ``wrong_header``,
    ``invalid_value`` or ``ready``.
    """
    file_key = [*_DELIVERY_KEY, "file_name"]
    latest_uploads = latest_per_key(
        offers.select(*file_key, *UPLOAD_ORDER), file_key, UPLOAD_ORDER
    )
    check_results = union_by_name(
        [
            parse_csv_records(offers).select(
                "upload_id", case_by_source(_is_invalid_record).alias("is_invalid")
            ),
            validate_headers(offers).select(
                "upload_id",
                col("verdict").isin(*_ACCEPTED_HEADER_STATUSES).alias("is_safe"),
            ),
        ]
    )
    upload_stats = check_results.groupBy("upload_id").agg(
        count("is_invalid").alias("records"),
        count_if("is_invalid").alias("invalid_records"),
        bool_and("is_safe").alias("is_safe"),
    )
    status = (
        when(col("missing_files") > 0, "missing_file")
        .when(col("wrong_headers") > 0, "wrong_header")
        .when(col("invalid_records") > 0, "invalid_value")
        .otherwise("ready")
    )
    return (
        latest_uploads.join(upload_stats, "upload_id", "left")
        .groupBy(*_DELIVERY_KEY)
        .agg(
            (len(SOURCES) - count_if(col("records") > 0)).alias("missing_files"),
            count_if(~col("is_safe")).alias("wrong_headers"),
            zeroifnull(F.sum("records")).alias("records"),
            zeroifnull(F.sum("invalid_records")).alias("invalid_records"),
        )
        .withColumn("status", status)
    )


def _is_invalid_record(source: Source) -> Column:
    return has_invalid_value(
        source, lambda name: col("fields")[list(source.columns).index(name)]
    )
