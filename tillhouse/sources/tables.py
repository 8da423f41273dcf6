"""Partitioned Parquet tables stored in folders and modified only through Spark's own writers.

Every replacement is a dynamic partition overwrite: Spark stages the new files and swaps the partitions
in only after the whole job succeeds. A failed job therefore leaves existing rows intact, and a table can be
rewritten from its own contents in one pass. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from io import BytesIO
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_start
from tillhouse.model import Columns, TableSpec, to_ddl
from tillhouse.operators.sizing import (
    MAX_HELD_BYTES,
    repartition_for_write,
    input_bytes,
)
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import COMPRESSION

MONTH_PARTITION = "part_month"
# Dynamic overwrite requires partitions, so a table with no unit or month column gets a single dummy partition.
SINGLE_PARTITION = "part_all"
# Spark's folder name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

UnitFilter = Collection[str] | None
MonthFilter = Collection[date] | None


@dataclass(frozen=True)
class Table:
    """A table defined by a spec and a location. ``units`` and ``months`` are partition filters; ``None`` selects all.

    A unit is a value of the ``spec.unit`` partition column. ``after_write`` is called with the table after each write.
    """

    spec: TableSpec
    location: Location
    after_write: Callable[[Table], object] = field(
        default=lambda table: None, compare=False
    )

    @property
    def spark(self) -> SparkSession:
        """The session used to read and write the table."""
        return self.location.spark

    @property
    def month_column(self) -> str:
        """The name of the month partition column."""
        return self.spec.month_of if self.spec.monthly else MONTH_PARTITION

    @property
    def partition_columns(self) -> Columns:
        """The partition columns and their types, outermost first."""
        columns = {self.spec.unit: "string"} if self.spec.unit else {}
        if self.spec.month_of:
            columns[self.month_column] = "date"
        return columns or {SINGLE_PARTITION: "int"}

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._schema_file.exists()

    def create(self) -> None:
        """Create the table if it does not exist, storing the declared schema in a Parquet summary file for readers.

        Raises ``FileExistsError`` if the folder contains other data, so a mistyped root cannot cause data loss.
        """
        if self.exists():
            return
        if self.location.names(limit=1):
            raise FileExistsError(
                f"{self.location.path} is in use, but is not the table {self.spec.name}"
            )
        metadata_buffer = BytesIO()
        pq.write_metadata(
            to_arrow_schema(StructType.fromDDL(to_ddl(self.spec.columns))),
            metadata_buffer,
        )
        self._schema_file.write(metadata_buffer.getvalue())

    def has_partitions(self) -> bool:
        """Return whether rows were ever written, based only on partition folder names."""
        return bool(self.location.names(limit=1))

    def units(self) -> set[str]:
        """Return every unit ever written, based only on partition folder names."""
        return {
            _parse_partition_value(name)
            for name in self.location.names()
            if name.startswith(f"{self.spec.unit}=")
        }

    def months(self, units: UnitFilter = None) -> set[date]:
        """Return every month ever written for these units. Truncated partitions keep their folders and are included."""
        return {
            _parse_partition_month(folder.path.rpartition("/")[2])
            for folder in self._partitions(units, None)
        } - {None}

    def stored_bytes(self) -> int:
        """Return the total size of the table's files in bytes."""
        return sum(folder.extent()[1] for folder in self._folders(None, None))

    def outward_layout(self) -> tuple[Location, Columns]:
        """Return the location and partition columns to expose to external readers, hiding the dummy partition."""
        if SINGLE_PARTITION not in self.partition_columns:
            return self.location, self.partition_columns
        partition_value = self._sole_partition()
        return (
            self.location / f"{SINGLE_PARTITION}={partition_value}"
            if partition_value
            else self.location
        ), {}

    def read(self, units: UnitFilter = None, months: MonthFilter = None) -> DataFrame:
        """Read the table without its internal partition and bookkeeping columns. A missing table reads as empty."""
        return self.spec.for_readers(self.spec.conform(self.scan(units, months)))

    def scan(self, units: UnitFilter = None, months: MonthFilter = None) -> DataFrame:
        """Read the table with all columns, listing files only in the selected partitions."""
        df = self._files(self._folders(units, months))
        # Units are never null, so a null partition value represents the empty string.
        return df.fillna({self.spec.unit: ""}) if self.spec.unit else df

    def read_as_stored(self) -> DataFrame:
        """Read the table with the schema inferred from its files rather than the declared schema."""
        reader = self.spark.read
        if any(folder.names(limit=1) for folder in self._partitions(None, None)):
            reader = reader.option("pathGlobFilter", "*.parquet")
        return reader.parquet(self.location.path).drop(
            MONTH_PARTITION, SINGLE_PARTITION
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, cast to the declared schema."""
        self._writer(rows).mode("append").parquet(self.location.path)
        self.after_write(self)

    def replace(
        self,
        rows: DataFrame,
        units: UnitFilter = None,
        months: MonthFilter = None,
        *,
        is_copy: bool = False,
    ) -> None:
        """Overwrite the selected partitions with ``rows``, which must all belong to those partitions.

        Other partitions are not modified. Set ``is_copy`` if the rows are stored rows that were only filtered or
        converted, which may allow the write to skip a shuffle.
        """
        writer = (
            self._writer(rows, is_copy)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        with self._replacing(units, months):
            writer.parquet(self.location.path)
        self.after_write(self)

    def clear(self, units: UnitFilter = None, months: MonthFilter = None) -> None:
        """Truncate the selected partitions."""
        self.create()
        self._empty(
            [
                folder
                for folder in self._partitions(units, months)
                if folder.names(limit=1)
            ]
        )
        self.after_write(self)

    def scan_files(self) -> DataFrame:
        """Like ``scan``, but add ``file_bytes``: the file size on the first row of each data file, null otherwise."""
        if not (folders := self._folders(None, None)):
            return self.scan().withColumn("file_bytes", lit(None).cast("bigint"))
        file_size = when(col("_metadata.row_index") == 0, col("_metadata.file_size"))
        return self._files(folders).withColumn("file_bytes", file_size)

    def storage_by_month(self) -> DataFrame:
        """Return row, file and byte counts per ``month`` for a month-partitioned table, plus totals under a null month."""
        aggregates = [
            count("*").alias("rows_from_files"),
            *build_file_stats_aggregates(),
        ]
        scan_df = self.scan_files()
        monthly_df = scan_df.groupBy(month_start(self.month_column).alias("month")).agg(
            *aggregates
        )
        return monthly_df.unionByName(
            scan_df.agg(*aggregates), allowMissingColumns=True
        )

    @property
    def _schema_file(self) -> Location:
        return self.location / "_common_metadata"

    def _sole_partition(self) -> int:
        """Return the dummy partition's value: the highest if there are several, or 0 if none was written."""
        return max(
            (int(_parse_partition_value(name)) for name in self.location.names()),
            default=0,
        )

    def _files(self, folders: Sequence[Location]) -> DataFrame:
        schema = to_ddl({**self.spec.columns, **self.partition_columns})
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*(folder.path for folder in folders))

    def _writer(self, rows: DataFrame, is_copy: bool = False) -> DataFrameWriter:
        self.create()
        rows = self.spec.conform(rows)
        if self.spec.monthly:
            if not self.spec.sliced or input_bytes(rows) <= MAX_HELD_BYTES:
                # Shuffle by year: a key's monthly rows are similar and compress well together, unlike a single month's rows.
                rows = repartition_for_write(
                    rows.withColumn("_year", year(self.spec.month_of)), ["_year"]
                ).drop("_year")
            rows = rows.sortWithinPartitions(
                *dict.fromkeys([*self.partition_columns, *self.spec.key])
            )
        elif self.spec.month_of:
            rows = rows.withColumn(MONTH_PARTITION, month_start(self.spec.month_of))
            rows = repartition_for_write(rows, list(self.partition_columns), is_copy)
        elif not self.spec.unit:
            rows = rows.withColumn(SINGLE_PARTITION, lit(1))
        return rows.write.option("compression", COMPRESSION).partitionBy(
            *self.partition_columns
        )

    @contextmanager
    def _replacing(self, units: UnitFilter, months: MonthFilter) -> Iterator[None]:
        """Wrap a dynamic overwrite and truncate selected partitions that got no new rows, which Spark leaves as is."""
        old_files = [
            (folder, name)
            for folder in self._partitions(units, months)
            for name in folder.names(limit=1)
        ]
        yield
        self._empty([folder for folder, name in old_files if (folder / name).exists()])

    def _empty(self, partitions: Sequence[Location]) -> None:
        """Overwrite the partitions with an empty DataFrame, using a partitioned write so that no empty file is created."""
        if partitions:
            empty_df = create_local_dataframe(self.spark, [], "level int, value int")
            write_tasks = [
                partial(empty_df.write.parquet, folder.path, "overwrite", "level")
                for folder in partitions
            ]
            run_concurrently(self.spark, *write_tasks)

    def _folders(self, units: UnitFilter, months: MonthFilter) -> list[Location]:
        """Return the smallest set of folders that covers exactly the selected partitions."""
        if units is None and months is None:
            return [self.location] if self.location.exists() else []
        return self._partitions(units, months, depth=1 if months is None else None)

    def _partitions(
        self, units: UnitFilter, months: MonthFilter, depth: int | None = None
    ) -> list[Location]:
        filters = {self.spec.unit: units, self.month_column: months}
        folders = [self.location]
        for column in list(self.partition_columns)[:depth]:
            values, parse_value = filters.get(column), (
                _parse_partition_month
                if column == self.month_column
                else _parse_partition_value
            )
            folders = [
                folder / name
                for folder in folders
                for name in folder.names()
                if name.startswith(f"{column}=")
                and (values is None or parse_value(name) in values)
            ]
        return folders


def build_file_stats_aggregates() -> list[Column]:
    """Return ``file_count`` and ``total_bytes`` aggregates for ``Table.scan_files``. They read no data columns."""
    return [
        count("file_bytes").alias("file_count"),
        zeroifnull(F.sum("file_bytes")).alias("total_bytes"),
    ]


def _parse_partition_value(folder_name: str) -> str:
    value = folder_name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def _parse_partition_month(folder_name: str) -> date | None:
    value = _parse_partition_value(folder_name)
    return date.fromisoformat(value).replace(day=1) if value else None
