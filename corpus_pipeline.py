"""Corpus preprocessing pipeline: toxicity filtering, line and near-duplicate deduplication, source mixing, tokenization.

Each stage takes the Spark session, the output of the previous stage, and the dataset directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tillhouse.llm import queries
from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.line_chunks import remove_duplicate_chunks
from tillhouse.llm.mixing import round_robin_weights, mix_sources
from tillhouse.llm.near_copies import drop_near_duplicates
from tillhouse.llm.pieces import PieceModel, encode_pieces
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.sources.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a grammar trained on the dataset's labels. Null and empty texts are kept."""
    return drop_toxic(
        docs, queries.train_grammar(docs, queries.table(spark, sf_dir, "labels"))
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence. Rows are kept even if their text becomes empty."""
    row_col = unique_column_name(docs, "row")
    cleaned = remove_duplicate_chunks(
        docs.select("doc_id", "text", struct("*").alias(row_col))
    )
    return _update_char_counts(
        cleaned.select(
            col(row_col).withField("text", col("text")).alias(row_col)
        ).select(f"{row_col}.*")
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form one cluster; rows with a null id are kept."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its budget. Texts with no words are dropped."""
    weights = round_robin_weights(queries.SOURCE_WEIGHTS)
    return _update_char_counts(
        mix_sources(docs, weights, queries.MIX_SCALE, queries.MAX_EPOCHS)
    )


def encoded_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and the decoded text. A null text yields no ids."""
    model = PieceModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE))
    return encode_pieces(docs, model, decode=True).select(
        "doc_id", *queries.piece_checksums(), "source", "ids"
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_by_source),
    ("piece_encoding", encoded_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result to shared storage for the next stage."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, keeping the existing value where the text is null."""
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))
