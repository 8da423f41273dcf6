"""Assertion helpers and test data builders."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import TRANSACTIONS, Columns, to_ddl
from tillhouse.plans.silver import to_sales_lines
from tillhouse.session import create_local_dataframe
from tillhouse.sources.dataset import TABLES, Dataset

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(12,4)": "decimal(12,4)",
    "DECIMAL(18,4)": "decimal(18,4)",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query against the dataset's tables and return the relation."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, in any order. Only floats are compared with a tolerance."""

    def sort_key(row: Sequence) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(df.collect(), expected.fetchall())


def create_df(spark: SparkSession, columns: Columns, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts. Missing columns are null; dates, timestamps and decimals may be strings."""
    parsers = {
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
        "decimal": Decimal,
    }

    def coerce(value, dtype: str):
        parse = parsers.get(dtype.partition("(")[0])
        return parse(str(value)) if parse and value is not None else value

    return create_local_dataframe(
        spark,
        [[coerce(row.get(n), dtype) for n, dtype in columns.items()] for row in rows],
        to_ddl(columns),
    )


def make_audit_values(batch_id: str = "b1", day: int = 1) -> dict:
    """Return audit column values for a batch ingested on the given day of March 2021."""
    return {
        "batch_id": batch_id,
        "ingest_ts": datetime(2021, 3, day),
        "source_file_name": "file.csv",
    }


def line(
    day: date | str | None,
    customer: str | None = "c",
    article: int | None = 1,
    price=1,
    **overrides,
) -> dict:
    """Build a bronze transaction row."""
    sale = {
        "t_dat": day,
        "customer_id": customer,
        "article_id": article,
        "price": price,
        "sales_channel_id": 1,
    }
    return {**sale, **make_audit_values(), **overrides}


def transactions(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Create a bronze transactions DataFrame from transaction rows."""
    return create_df(spark, TRANSACTIONS.bronze.columns, lines)


def sales(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Create a sales fact DataFrame from transaction rows."""
    return to_sales_lines(transactions(spark, lines))


def write_dataset(
    spark: SparkSession, folder: Path, **tables: Iterable[dict]
) -> Dataset:
    """Write the given rows as a Parquet dataset. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    dataset = Dataset(spark, str(folder))
    for name, columns in TABLES.items():
        pq.write_table(
            create_df(spark, columns, tables.pop(name, [])).toArrow(),
            dataset.path(name),
        )
    assert not tables
    return dataset


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format rows as sorted strings of space-separated values, for comparison with inline expected results."""
    return sorted(
        " ".join(map(str, row)) for row in df.select(*(columns or df.columns)).collect()
    )


def data_files(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each data file under the folder to its modification time."""
    files = (
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and not path.name.startswith(("_", "."))
    )
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
