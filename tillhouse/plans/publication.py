"""Audit published marts against their semantic models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.duplicates import find_duplicate_candidates, repeated_keys
from tillhouse.session import create_local_dataframe


def build_publication_report(
    models: DataFrame, published_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report whether each model's table is published, has the declared columns and is unique at its grain."""
    audit_schema = "model_name string, row_count bigint, missing_columns int, repeated_keys bigint, null_segments bigint"
    is_published = col("table_reference").isin(list(published_tables))
    audits = [
        _audit_model(model, published_tables[model.table_reference])
        for model in models.filter(is_published).collect()
    ]
    statuses = models.select(
        "model_name", "table_reference", is_published.alias("is_published")
    )
    return statuses.join(
        union_by_name(
            [create_local_dataframe(models.sparkSession, [], audit_schema), *audits]
        ),
        "model_name",
        "left",
    )


def _audit_model(model: Row, df: DataFrame) -> DataFrame:
    missing_column_count = sum(
        column is None or column.column_name not in df.columns
        for column in model.model_columns
    )
    grain = sorted(set(model.grain)) if set(model.grain) <= set(df.columns) else []
    has_segment_col = "rfm_segment" in df.columns
    is_segment_null = col("rfm_segment").isNull() if has_segment_col else lit(False)
    counts = df.agg(
        count("*").alias("_rows"),
        count_if(is_segment_null).alias("_nulls"),
        lit(0).alias("_keys"),
    )
    if grain:
        duplicate_keys = repeated_keys(find_duplicate_candidates(df, grain), grain)
        counts = union_by_name([counts, duplicate_keys.agg(count("*").alias("_keys"))])
    return counts.agg(
        lit(model.model_name).alias("model_name"),
        zeroifnull(F.sum("_rows")).alias("row_count"),
        lit(missing_column_count).alias("missing_columns"),
        when(lit(bool(grain)), F.sum("_keys")).alias("repeated_keys"),
        when(lit(has_segment_col), zeroifnull(F.sum("_nulls"))).alias("null_segments"),
    )
