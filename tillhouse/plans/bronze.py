"""Parse and validate raw text records into typed bronze rows."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    replace,
    struct,
    when,
)

from tillhouse.functions.dates import ingest_ts_literal
from tillhouse.functions.parsing import is_invalid, parse_lenient, parse_strict
from tillhouse.model import TRANSACTIONS, Source
from tillhouse.operators.keyed import union_by_name

log = logging.getLogger(__name__)


def to_bronze_rows(
    records: DataFrame,
    source: Source,
    batch_id: Column,
    ingest_ts: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Parse each raw record into a bronze row, adding the audit columns and any ``extra_cols``.

    Unparseable values become null, so a strict source must be validated with ``has_invalid_value``.
    """
    parse = parse_strict if source.strict else parse_lenient
    return records.select(
        *(
            parse(col(name), data_type).alias(name)
            for name, data_type in source.columns.items()
        ),
        ingest_ts.alias("ingest_ts"),
        lit(source.file_name).alias("source_file_name"),
        batch_id.alias("batch_id"),
        *extra_cols,
    )


def _invalid_flags_by_column(
    source: Source, get_column: Callable[[str], Column] = col
) -> dict[str, Column]:
    validated_columns = {
        name: data_type
        for name, data_type in source.columns.items()
        if source.strict and data_type != "string"
    }
    return {
        name: is_invalid(get_column(name), data_type)
        for name, data_type in validated_columns.items()
    }


def has_invalid_value(
    source: Source, get_column: Callable[[str], Column] = col
) -> Column:
    """Return whether a raw record fails validation, which is always false for a lenient source.

    ``get_column`` resolves a column name to its raw value.
    """
    return reduce(
        operator.or_, _invalid_flags_by_column(source, get_column).values(), lit(False)
    )


def count_invalid_values(records: DataFrame, source: Source) -> DataFrame:
    """Count the occurrences of each invalid ``raw_value`` in a strict source, per load date and column."""
    violations = [
        when(
            invalid_flag,
            struct(lit(name).alias("column_name"), col(name).alias("raw_value")),
        )
        for name, invalid_flag in _invalid_flags_by_column(source).items()
    ]
    return (
        records.select(
            lit(source.name).alias("source"), "load_date", inline(array(violations))
        )
        .filter(col("column_name").isNotNull())
        .groupBy("source", "load_date", "column_name", "raw_value")
        .agg(F.count("*").alias("row_cnt"))
    )


def default_batch_id() -> Column:
    """Return the default batch ID: the load date formatted as ``yyyyMMdd``."""
    return replace(col("load_date").cast("string"), lit("-"))


def get_accepted_rows(
    records: DataFrame, source: Source, ingest_ts: datetime
) -> DataFrame:
    """Return the bronze rows for load dates with no invalid values, and log each rejected date."""
    if source.strict:
        rejected_dates = dict(
            records.filter(has_invalid_value(source))
            .groupBy("load_date")
            .count()
            .collect()
        )
        for load_date, count in sorted(rejected_dates.items()):
            log.warning(
                "refused %s of %s: %d records hold invalid values",
                source.file_name,
                load_date,
                count,
            )
        records = records.filter(~col("load_date").isin(list(rejected_dates)))
    return to_bronze_rows(
        records, source, default_batch_id(), ingest_ts_literal(ingest_ts)
    )


def batch_ids_of(rows: DataFrame) -> set[str]:
    """Collect the distinct batch IDs in ``rows``. There is one ID per load."""
    return {row.batch_id for row in rows.select("batch_id").distinct().collect()}


def replay_diff(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the purchase lines whose row count differs between a stored batch and its replay."""
    is_replayed = col("batch_id").isin(
        list(batch_ids_of(stored) & batch_ids_of(incoming))
    )
    tagged_dfs = [
        stored.withColumn("is_stored", lit(True)),
        incoming.withColumn("is_stored", lit(False)),
    ]
    old_count = col("stored_cnt")
    new_count = col("delivered_cnt")
    return (
        union_by_name(tagged_dfs)
        .filter(is_replayed)
        .groupBy("batch_id", *TRANSACTIONS.columns)
        .agg(
            count_if("is_stored").alias("stored_cnt"),
            count_if(~col("is_stored")).alias("delivered_cnt"),
        )
        .filter(old_count != new_count)
        .withColumn(
            "change_type",
            when(old_count == 0, "added")
            .when(new_count == 0, "withdrawn")
            .otherwise("recounted"),
        )
    )
