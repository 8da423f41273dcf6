"""Bucketed tables with one row per key, upserted on every load: the dimensions and the customer-article totals.

Files are bucketed by the key or a subset of it, so a merge shuffles only the changes. The much larger set of existing
rows is read and rewritten bucket by bucket, each within a single task. Files are sorted by the key so that repeated
ids compress well.

Spark overwrites a partition by deleting it and then moving the new one in. Here that partition is the whole table, so
merging after an interrupted overwrite would permanently lose keys. Each write therefore ends by recording its file
count and total size in a manifest, and a table that does not match its manifest can only be fully replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.errors import CorruptTableError
from tillhouse.model import to_ddl
from tillhouse.operators.sizing import (
    Reducer,
    estimate_in_memory_task_count,
    input_bytes,
    repartition_and_aggregate,
)
from tillhouse.sources.catalog import sql_text
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import COMPRESSION, scratch_folder
from tillhouse.sources.tables import SINGLE_PARTITION, MonthFilter, Table, UnitFilter

# Spark's default maximum number of buckets per table.
_MAX_BUCKETS = 100_000
# Maximum compressed input per task for the build side of a hash join, which cannot spill.
_HASHED_BYTES = 4 << 20
# Precedes the bucket columns in the write manifest. If absent, the table was bucketed by the full key.
_BUCKET_KEY_SEPARATOR = b", by "

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


class BucketedTable(Table):
    """A table with a single partition whose value is the bucket count, which grows with the table."""

    def bucket_count(self) -> int:
        """Return the current number of buckets, or 0 before the first write."""
        return self._sole_partition()

    def is_intact(self) -> bool:
        """Return whether the data files match the manifest of the last completed write."""
        return (
            not self._note_file.exists()
            or self._note_file.read().partition(_BUCKET_KEY_SEPARATOR)[0]
            == self._note()
        )

    def verify(self) -> None:
        """Raise ``CorruptTableError`` if the data files do not match the manifest."""
        if not self.is_intact():
            raise CorruptTableError(
                f"{self.spec.name} was left incomplete by an interrupted write; rebuild it from bronze"
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self.merge(
            self.spec.conform(rows),
            lambda existing_df, new_df: existing_df.unionByName(new_df),
        )

    def replace(
        self,
        rows: DataFrame,
        units: UnitFilter = None,
        months: MonthFilter = None,
        *,
        is_copy: bool = False,
    ) -> None:
        """Overwrite the whole table. It is not partitioned by unit or month, so those filters are ignored."""
        self.rebuild(rows)

    def rebuild(
        self,
        rows: DataFrame,
        reduce: Reducer | None = None,
        keyed_like: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table with ``rows``, first aggregating them to one row per key with ``reduce`` if given.

        If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``keyed_like``.
        """
        num_buckets = self._buckets_for(rows)
        self._write(self._dealt(rows, num_buckets, reduce, keyed_like), num_buckets)

    def clear(self, units: UnitFilter = None, months: MonthFilter = None) -> None:
        """Truncate the table."""
        self.replace(self._files([]))

    def merge(
        self,
        changes_df: DataFrame,
        combine_fn: CombineFn,
        sized_like: DataFrame | None = None,
        reduce: Reducer | None = None,
        keyed_like: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``combine_fn(existing rows, changes_df)``, which should join the two on the key.

        If the changes are filtered from a much larger input, pass a DataFrame that bounds their size as ``sized_like``.
        If they still need to be aggregated by key, pass that aggregation as ``reduce``. Skewed keys are then detected
        in ``keyed_like``, which defaults to the changes themselves.
        """
        existing_df = self.scan_buckets()
        size_bound_df = changes_df if sized_like is None else sized_like
        num_buckets = self._buckets_for(existing_df, size_bound_df)
        if num_buckets != self.bucket_count():
            existing_df = existing_df.repartition(num_buckets, *self.spec.bucket_key)
        changes_df = self._dealt(changes_df, num_buckets, reduce, keyed_like)
        if (
            not self.spec.bucket_by
            and input_bytes(size_bound_df) <= num_buckets * _HASHED_BYTES
        ):
            # Bucketing by the full key avoids skew, so each bucket's changes fit in memory and existing rows need no sort.
            changes_df = changes_df.hint("shuffle_hash")
        self._write(combine_fn(existing_df, changes_df), num_buckets)

    def scan_buckets(self) -> DataFrame:
        """Read the table partitioned by bucket, so joins and aggregations on the key need no further shuffle."""
        if not self.has_partitions():
            return self.spec.conform(self.scan())
        if self._stored_bucket_key() != self.spec.bucket_key:
            return self.spec.conform(self.scan()).repartition(
                self.bucket_count(), *self.spec.bucket_key
            )
        with self._in_catalog(self._folders()[0], self.bucket_count()) as table_name:
            return self.spark.table(table_name)

    def aligned(self, rows: DataFrame, reduce: Reducer) -> DataFrame:
        """Aggregate ``rows`` by key with ``reduce``, co-partitioned with ``scan_buckets`` to avoid another shuffle."""
        return self._dealt(rows, self._buckets_for(rows), reduce)

    def snapshot(self) -> BucketedTable:
        """Return a copy in scratch storage with the same bucketing, unaffected by later writes to this table."""
        self.verify()
        snapshot_table = BucketedTable(
            self.spec, Location(self.spark, scratch_folder(self.spark, "snapshot"))
        )
        if self.has_partitions():
            snapshot_table._write(self.scan_buckets(), self.bucket_count())
        return snapshot_table

    def _dealt(
        self,
        rows: DataFrame,
        num_buckets: int,
        reduce: Reducer | None,
        keyed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Repartition rows by the bucket key, aggregating them with ``reduce`` if given."""
        bucket_key = self.spec.bucket_key
        if reduce is None:
            return rows.repartition(num_buckets, *bucket_key)
        return repartition_and_aggregate(
            rows, bucket_key, num_buckets, reduce, keyed_like
        )

    def _buckets_for(self, *input_dfs: DataFrame) -> int:
        """Choose the bucket count. Rebucketing shuffles the whole table, so defer it until twice as many are needed."""
        current = self.bucket_count()
        required = min(estimate_in_memory_task_count(*input_dfs), _MAX_BUCKETS)
        return required if required >= 2 * current else current

    def _folders(
        self, units: UnitFilter = None, months: MonthFilter = None
    ) -> list[Location]:
        """Return only the partition with the highest bucket count. Any others are stale leftovers from rebucketing."""
        self.verify()
        num_buckets = self.bucket_count()
        return (
            [self.location / f"{SINGLE_PARTITION}={num_buckets}"] if num_buckets else []
        )

    @property
    def _note_file(self) -> Location:
        return self.location / "_last_write"

    def _note(self) -> bytes:
        file_count, total_bytes = (
            self.location / f"{SINGLE_PARTITION}={self.bucket_count()}"
        ).extent()
        return (
            f"{file_count} files of {total_bytes} bytes".encode()
            if total_bytes
            else b"no rows"
        )

    def _stored_bucket_key(self) -> tuple[str, ...]:
        """Return the bucket columns of the existing files, which may differ from the spec until the next write."""
        recorded_key = (
            self._note_file.read().partition(_BUCKET_KEY_SEPARATOR)[2]
            if self._note_file.exists()
            else b""
        )
        return (
            tuple(recorded_key.decode().split(",")) if recorded_key else self.spec.key
        )

    def _write(self, rows: DataFrame, num_buckets: int) -> None:
        self.create()
        options = f"partitionOverwriteMode 'dynamic', compression '{COMPRESSION}'"
        layout_clause = f"OPTIONS ({options}) PARTITIONED BY ({SINGLE_PARTITION} int)"
        order = f"SORTED BY ({', '.join(self.spec.key)})"
        with self._replacing(None, None), self._in_catalog(
            self.location, num_buckets, layout_clause, order
        ) as table_name:
            self.spec.conform(rows).withColumn(
                SINGLE_PARTITION, lit(num_buckets)
            ).write.insertInto(table_name, overwrite=True)
        self._note_file.write(
            self._note()
            + _BUCKET_KEY_SEPARATOR
            + ",".join(self.spec.bucket_key).encode(),
            overwrite=True,
        )
        self.after_write(self)

    @contextmanager
    def _in_catalog(
        self,
        folder: Location,
        num_buckets: int,
        layout_clause: str = "",
        order: str = "",
    ) -> Iterator[str]:
        """Temporarily register the folder as an external table, since Spark supports bucketing only via the catalog."""
        table_name = f"spark_catalog.default.tillhouse_{uuid.uuid4().hex}"
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({to_ddl(self.spec.columns)}) USING parquet {layout_clause}
            CLUSTERED BY ({", ".join(self.spec.bucket_key)}) {order} INTO {num_buckets} BUCKETS
            LOCATION {sql_text(folder.qualified())}"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
