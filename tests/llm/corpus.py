"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for temporary columns, plus two that require quoting.
CONFLICTING_COLUMNS = "fields part carry key cuts cut is_whole loss winner verdict copy row size digest bucket class_id".split()
CONFLICTING_COLUMNS += ["lines", "name", "toxic", "text_hash", "a.b", "two words"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text. Texts from different seeds share no five-word shingle."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(("ka", "lo", "mi", "né", "su", "ta", "vö", "zi"), k=4))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words \n",
    "two words",
    "nul\x00inside and\u00a0no-break \u2003 em\u3000 spaces \x85 next \x1c line",
    "😀 e\u0301 ﬁ Ａ 漢字 𐍈 İß",
    "▁marked▁▁spaces ▁",
    "<s> </s> <unk> <|endoftext|> <0x41> it's  they'll 'd",
    "line\r\nline\r\n\r\nline\n",
    "x" * 20_000,
    generate_text(0, 150_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence | str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from texts (assigned ids from 0) or ``(doc_id, text[, source])`` tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows_with_ids
    ]
    return create_local_dataframe(spark, records, DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` to ``docs``, with the column name as its value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    """Assert that ``rows`` is non-empty and every conflicting column still has its original value."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
