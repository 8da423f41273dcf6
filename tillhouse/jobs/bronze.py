"""Raw to bronze: load dated deliveries of three CSV files as batches that can be overwritten."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit

from tillhouse.errors import LoadRejectedError
from tillhouse.functions.dates import utc_now
from tillhouse.model import SOURCES, Source
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.bronze import has_invalid_value, to_bronze_rows
from tillhouse.plans.star import BronzeStore
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """One load date's files, with the batch id and ingest timestamp assigned to their rows."""

    load_date: date
    batch_id: str
    ingest_ts: datetime


@dataclass(frozen=True)
class BronzeLoadResult:
    """Rejections and row counts of a load. Counts are keyed by (load date, source name) or (batch id, source name)."""

    deliveries: Sequence[Delivery]
    refusals: dict[Delivery, LoadRejectedError]
    raw_rows: Counter[tuple[date, str]]
    rows_before: Counter[tuple[str, str]]
    rows_after: Counter[tuple[str, str]]

    @property
    def loaded_batches(self) -> list[str]:
        """The ids of the batches that were written."""
        return [
            delivery.batch_id
            for delivery in self.deliveries
            if delivery not in self.refusals
        ]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the load status and row counts, with one row per delivery and source."""
        rows = [
            (
                delivery.load_date,
                delivery.batch_id,
                source.name,
                (
                    self.refusals[delivery].status
                    if delivery in self.refusals
                    else "loaded"
                ),
                self.raw_rows[delivery.load_date, source.name],
                self.rows_before[delivery.batch_id, source.name],
                self.rows_after[delivery.batch_id, source.name],
            )
            for delivery in self.deliveries
            for source in SOURCES
        ]
        schema = """load_date date, batch_id string, source string, status string,
            raw_rows bigint, rows_before bigint, rows_after bigint"""
        return create_local_dataframe(spark, rows, schema)


def build_deliveries(
    load_dates: Iterable[date], ingest_ts: datetime | None = None
) -> list[Delivery]:
    """Build one delivery per date, with a date-based batch id. Timestamps step by 1 microsecond so later dates win."""
    base_ts = ingest_ts or utc_now()
    return [
        Delivery(
            day,
            day.isoformat().replace("-", ""),
            base_ts + timedelta(microseconds=offset),
        )
        for offset, day in enumerate(sorted(set(load_dates)))
    ]


def load_delivery(
    warehouse: Warehouse,
    raw: RawArea,
    load_date: date,
    batch_id: str,
    ingest_ts: datetime | None = None,
) -> BronzeLoadResult:
    """Load one date's files as the batch ``batch_id``, or raise ``LoadRejectedError`` and leave bronze unchanged."""
    delivery = Delivery(load_date, batch_id, ingest_ts or utc_now())
    result = load_deliveries(warehouse, raw, [delivery])
    if delivery in result.refusals:
        raise result.refusals[delivery]
    return result


def load_deliveries(
    warehouse: Warehouse, raw: RawArea, deliveries: Sequence[Delivery]
) -> BronzeLoadResult:
    """Overwrite the batch of each complete, valid delivery in all three bronze tables; log and skip the others.

    All files are validated before any write. Each table is written once, regardless of the number of deliveries.
    """
    if len({delivery.batch_id for delivery in deliveries}) < len(deliveries):
        raise ValueError("two deliveries of one load cannot share a batch id")
    (raw_counts, invalid_counts), counts_before = run_concurrently(
        warehouse.spark,
        partial(_count_raw_rows, raw, deliveries),
        partial(_count_stored_rows, warehouse, deliveries),
    )
    rejections = {
        delivery: error
        for delivery in deliveries
        if (error := _get_rejection(delivery, raw_counts, invalid_counts))
    }
    for error in rejections.values():
        log.warning("%s", error)
    if accepted := [delivery for delivery in deliveries if delivery not in rejections]:
        run_concurrently(
            warehouse.spark,
            *(
                partial(_overwrite_batches, warehouse, raw, source, accepted)
                for source in SOURCES
            ),
        )
    return BronzeLoadResult(
        deliveries,
        rejections,
        raw_counts,
        counts_before,
        _count_stored_rows(warehouse, deliveries),
    )


def import_bronze(
    warehouse: Warehouse, store: BronzeStore, sources: Sequence[Source] = SOURCES
) -> None:
    """Bootstrap a warehouse by copying bronze history from an external store."""

    def copy_table(source: Source) -> None:
        warehouse.table(source.bronze).replace(store.bronze(source), is_copy=True)

    run_concurrently(
        warehouse.spark, *(partial(copy_table, source) for source in sources)
    )


def _count_raw_rows(
    raw: RawArea, deliveries: Sequence[Delivery]
) -> tuple[Counter, Counter]:
    load_dates = [delivery.load_date for delivery in deliveries]
    flagged_df = union_by_name(
        raw.read(source, load_dates).select(
            "load_date",
            lit(source.name).alias("source"),
            has_invalid_value(source).alias("is_invalid"),
        )
        for source in SOURCES
    )
    counts = (
        flagged_df.groupBy("load_date", "source")
        .agg(F.count("*"), count_if("is_invalid"))
        .collect()
    )
    return (
        Counter({(day, name): row_count for day, name, row_count, _ in counts}),
        Counter({(day, name): invalid_count for day, name, _, invalid_count in counts}),
    )


def _get_rejection(
    delivery: Delivery, raw_counts: Counter, invalid_counts: Counter
) -> LoadRejectedError | None:
    day = delivery.load_date
    if missing_files := [
        source.file_name for source in SOURCES if not raw_counts[day, source.name]
    ]:
        return LoadRejectedError(
            "missing_file",
            f"refused the delivery of {day}: no records of {', '.join(missing_files)}",
        )
    if invalid_files := [
        source.file_name for source in SOURCES if invalid_counts[day, source.name]
    ]:
        return LoadRejectedError(
            "invalid_value",
            f"refused the delivery of {day}: invalid values in {', '.join(invalid_files)}",
        )
    return None


def _overwrite_batches(
    warehouse: Warehouse, raw: RawArea, source: Source, deliveries: Sequence[Delivery]
) -> None:
    schema = "load_date date, batch_id string, ingest_ts timestamp_ntz"
    batch_metadata_df = create_local_dataframe(
        warehouse.spark, map(astuple, deliveries), schema
    )
    raw_df = raw.read(source, [delivery.load_date for delivery in deliveries])
    enriched_df = raw_df.join(broadcast(batch_metadata_df), "load_date")
    bronze_df = to_bronze_rows(enriched_df, source, col("batch_id"), col("ingest_ts"))
    warehouse.table(source.bronze).replace(
        bronze_df, units=[delivery.batch_id for delivery in deliveries]
    )


def _count_stored_rows(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> Counter:
    batch_ids = [delivery.batch_id for delivery in deliveries]
    stored_df = union_by_name(
        warehouse.bronze(source, batch_ids).select(
            "batch_id", lit(source.name).alias("source")
        )
        for source in SOURCES
    )
    counts = stored_df.groupBy("batch_id", "source").count().collect()
    return Counter({(batch_id, name): count for batch_id, name, count in counts})
