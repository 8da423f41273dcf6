"""The raw landing zone, with CSV files stored in ``<root>/<file name without .csv>/load_date=<yyyy-MM-dd>/``."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tillhouse.functions.dates import parse_day
from tillhouse.model import SOURCES, Source, to_ddl
from tillhouse.session import create_local_dataframe
from tillhouse.sources.folders import Location

# RFC 4180: a quote inside a quoted field is doubled. Backslashes, NULs and surrounding whitespace are preserved.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LOAD_DATE_PREFIX = "load_date="
# Multiline CSV files are not splittable, so cap the number of records per exported file.
_RECORDS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class RawArea:
    """The landing zone for one feed. Columns are read as strings and mapped by position; the header is skipped.

    Set ``multiline`` only if quoted fields may contain line breaks: Spark cannot split such a file across tasks.
    """

    spark: SparkSession
    root: str
    multiline: bool = False

    def folder(self, source: Source) -> Location:
        """Return the folder containing a source's ``load_date`` partitions."""
        return Location(self.spark, self.root) / source.folder

    def load_dates(self) -> list[date]:
        """Return the load dates for which any source has a partition, in ascending order."""
        names = {
            name
            for source in SOURCES
            for name in self.folder(source).names()
            if name.startswith(_LOAD_DATE_PREFIX)
        }
        return sorted(parse_day(name.removeprefix(_LOAD_DATE_PREFIX)) for name in names)

    def read(self, source: Source, load_dates: Collection[date]) -> DataFrame:
        """Read the records for the given dates, with a ``load_date`` column. Missing partitions are skipped."""
        folder = self.folder(source)
        existing_partitions = sorted(
            {f"{_LOAD_DATE_PREFIX}{day}" for day in load_dates}.intersection(
                folder.names()
            )
        )
        schema = to_ddl({**source.text_columns, "load_date": "date"})
        if not existing_partitions:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(
            **self._read_options, basePath=folder.path
        )
        return reader.csv([(folder / name).path for name in existing_partitions])

    def read_stream(
        self, source: Source, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the records from a source's existing and newly arriving files, with a ``load_date`` column."""
        options = {**self._read_options, "recursiveFileLookup": "true"}
        if max_files_per_trigger:
            options["maxFilesPerTrigger"] = str(max_files_per_trigger)
        reader = self.spark.readStream.schema(to_ddl(source.text_columns)).options(
            **options
        )
        raw_df = reader.csv(self.folder(source).path)
        # Partition discovery would miss the date column if the stream started before the first file arrived.
        return raw_df.withColumn(
            "load_date", _extract_load_date(col("_metadata.file_path"))
        )

    def export(self, source: Source, raw_df: DataFrame) -> None:
        """Write raw records as CSV with headers, partitioned by ``load_date``. The source must have no files yet."""
        writer = raw_df.selectExpr(*source.columns, "load_date").write.partitionBy(
            "load_date"
        )
        writer.options(
            **CSV_OPTIONS,
            header=True,
            quoteAll=True,
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        writer.csv(self.folder(source).path)

    def files(self, source: Source | None = None) -> DataFrame:
        """List ``load_date``, ``file_name``, ``path``, ``size_bytes`` and ``landed_at`` per file, for one or all sources."""
        folder = self.folder(source).path if source else self.root
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        return files_df.select(
            _extract_load_date(col("path")).alias("load_date"),
            substring_index("path", "/", -1).alias("file_name"),
            "path",
            col("length").alias("size_bytes"),
            col("modificationTime").alias("landed_at"),
        )

    @property
    def _read_options(self) -> dict[str, str]:
        """CSV reader options. ``lineSep`` is unset, so Spark accepts LF, CRLF and CR (if multiline, the header's ending)."""
        return {
            **CSV_OPTIONS,
            "header": "true",
            "multiLine": str(self.multiline).lower(),
        }


def _extract_load_date(path: Column) -> Column:
    return substring_index(
        substring_index(path, _LOAD_DATE_PREFIX, -1), "/", 1
    ).try_cast("date")
