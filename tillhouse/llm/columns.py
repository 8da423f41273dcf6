"""Column expressions and naming helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lit, regexp_count, split

# Word separators, for use inside a regex character class: space, tab, line and page breaks.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` to its first ``count`` words, preserving the original whitespace."""
    words = split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    return array_join(F.slice(words, 1, count.cast("int")), "")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` to ``df`` as a top-level column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
