"""Register tables in the Spark catalog so that SQL users and BI tools can query them by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import COLUMN_DESCRIPTIONS
from tillhouse.session import create_local_dataframe
from tillhouse.sources.tables import Table


def sql_text(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(table: Table, prefix: str = "") -> str:
    """Register the table as ``<prefix><layer>.<table>`` with table and column comments, and return that name.

    The table is external: its files stay in place and are managed by the warehouse. Publishing again picks up new
    partitions and files. Raises ``ValueError`` if the name is already registered for another location.
    """
    table.create()
    spark = table.spark
    table_name = f"{prefix}{table.spec.name}"
    table_uri = table.location.qualified()
    folder, partition_columns = table.outward_layout()
    columns_ddl = ", ".join(
        f"`{column}` {data_type}"
        + (
            f" COMMENT {sql_text(COLUMN_DESCRIPTIONS[column])}"
            if column in COLUMN_DESCRIPTIONS
            else ""
        )
        for column, data_type in {**table.spec.columns, **partition_columns}.items()
        if column not in table.spec.upkeep
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    location_clause = f"LOCATION {sql_text(folder.qualified())}"
    # Dropping a database deletes its folder, so give it a dedicated empty folder next to the tables.
    database_location = sql_text(f"{table_uri.rpartition('/')[0]}/_{prefix}database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {table_name.partition('.')[0]} LOCATION {database_location}"
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet {partition_clause} {location_clause}
        COMMENT {sql_text(table.spec.description)} TBLPROPERTIES (published_from = {sql_text(table_uri)})"""
    )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {table_name} ('published_from')").first().value
        != table_uri
    ):
        raise ValueError(f"{table_name} already names another table; choose a prefix")
    if partition_columns:
        spark.catalog.recoverPartitions(table_name)
    else:
        spark.sql(f"ALTER TABLE {table_name} SET {location_clause}")
    spark.catalog.refreshTable(table_name)
    return table_name


def get_catalog_entries(
    spark: SparkSession, table_names: Iterable[str], prefix: str = ""
) -> DataFrame:
    """Return whether each table is published and, if so, its schema, partition columns and description."""

    def describe_table(table_name: str) -> tuple:
        if not spark.catalog.tableExists(prefix + table_name):
            return table_name, False, None, None, None
        columns = spark.catalog.listColumns(prefix + table_name)
        data_columns = [
            f"{column.name} {column.dataType}"
            for column in columns
            if not column.isPartition
        ]
        partition_columns = [column.name for column in columns if column.isPartition]
        return (
            table_name,
            True,
            data_columns,
            partition_columns,
            spark.catalog.getTable(prefix + table_name).description,
        )

    schema = """table_name string, is_published boolean,
        data_columns array<string>, partition_columns array<string>, description string"""
    return create_local_dataframe(spark, map(describe_table, table_names), schema)
