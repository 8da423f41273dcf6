"""Read a dataset: a folder of ``<name>.parquet`` tables that holds a snapshot of a lakehouse between two loads."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import SOURCES, Source, to_ddl
from tillhouse.session import apply_default_plan_settings

QUESTION_COLUMNS = {
    "question_id": "string",
    "question": "string",
    "target_mart": "string",
    "expected_columns": "array<string>",
    "date_from": "date",
    "date_to": "date",
    "customer_id": "string",
    "asked_at": "timestamp_ntz",
    "embedding": "array<float>",
}
RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "run_no": "int",
    "question_id": "string",
    "responded_at": "timestamp_ntz",
    "body": "string",
}
STATEMENT_COLUMNS = {
    "statement_id": "bigint",
    "question_id": "string",
    "sql_text": "string",
}
UPLOAD_COLUMNS = {
    "upload_id": "bigint",
    "feed_id": "bigint",
    "load_date": "date",
    "file_name": "string",
    "offered_at": "timestamp_ntz",
    "content": "string",
}
MODEL_COLUMNS = {
    "model_name": "string",
    "table_reference": "string",
    "description": "string",
    "grain": "array<string>",
    "model_columns": "array<struct<column_name: string, data_type: string, description: string>>",
}
CONTEXT_COLUMNS = {
    "entry_id": "bigint",
    "kind": "string",
    "content": "string",
    "embedding": "array<float>",
}

TABLES = {
    **{f"bronze_{source.name}": source.bronze.columns for source in SOURCES},
    **{
        f"raw_{source.name}": {**source.text_columns, "load_date": "date"}
        for source in SOURCES
    },
    "source_files": UPLOAD_COLUMNS,
    "bi_questions": QUESTION_COLUMNS,
    "bi_responses": RESPONSE_COLUMNS,
    "bi_statements": STATEMENT_COLUMNS,
    "semantic_models": MODEL_COLUMNS,
    "context_entries": CONTEXT_COLUMNS,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a dataset folder with explicit schemas, avoiding schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read one of the tables in ``TABLES``."""
        return self.spark.read.schema(to_ddl(TABLES[table_name])).parquet(
            self.path(table_name)
        )

    def raw(self, source: Source) -> DataFrame:
        """Read a source's raw records that have not been loaded yet, with their ``load_date``."""
        return self.table(f"raw_{source.name}")

    def bronze(
        self, source: Source, batch_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Read a source's typed bronze rows, optionally filtered to the given batches."""
        apply_default_plan_settings(self.spark)
        bronze_df = self.table(f"bronze_{source.name}")
        return (
            bronze_df
            if batch_ids is None
            else bronze_df.filter(bronze_df["batch_id"].isin(list(batch_ids)))
        )
