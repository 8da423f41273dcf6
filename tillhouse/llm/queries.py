"""Queries that apply the corpus operators to the tables in a dataset folder, using production settings.

Tokenizer files are read from the folder given by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    try_element_at,
)

from tillhouse.llm.abuse_grammar import Grammar
from tillhouse.llm.exact_copies import find_exact_duplicates
from tillhouse.llm.line_chunks import remove_duplicate_chunks
from tillhouse.llm.mixing import round_robin_weights, plan_mix
from tillhouse.llm.near_copies import find_near_duplicates
from tillhouse.llm.neighbours import build_index, nearest_neighbours
from tillhouse.llm.pieces import PieceModel, encode_pieces
from tillhouse.llm.shards import read_shard_positions, write_shards
from tillhouse.llm.token_files import read_documents, write_token_files
from tillhouse.llm.toxicity import THRESHOLD, fit_grammar, score_toxicity
from tillhouse.sources.scratch import scratch_folder

NUM_FOLDS = 5
QUERY_EVERY, NEIGHBOURS = 50, 5
BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def train_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Fit the grammar, excluding the labels of the held-out fold."""
    return fit_grammar(docs, labels.filter(~_is_held_out()))


def piece_checksums() -> list[Column]:
    """Return columns for comparing two encodings: the token count and checksums of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity. The labels of a fifth of the documents are held out to measure accuracy."""
    docs = table(spark, sf_dir, "documents")
    scored = score_toxicity(docs, train_grammar(docs, table(spark, sf_dir, "labels")))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    folder = scratch_folder(spark, "tokens")
    write_token_files(
        table(spark, sf_dir, "documents"),
        folder,
        get_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    return read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that already occur earlier in the corpus."""
    cleaned = remove_duplicate_chunks(table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_chunks", "removed_lines")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 1.5 times the corpus size, capped at two epochs."""
    plan = plan_mix(
        table(spark, sf_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
        MIX_SCALE,
        MAX_EPOCHS,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning both checksums and the number of source bytes the pieces span."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE))
    encoded = encode_pieces(table(spark, sf_dir, "documents"), model, decode=True)
    spanned_bytes = coalesce(try_element_at("ends", lit(-1)) - get("starts", 0), lit(0))
    return encoded.select(
        "doc_id", *piece_checksums(), spanned_bytes.alias("spanned_bytes")
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates."""
    return find_exact_duplicates(table(spark, sf_dir, "documents"))


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as eight shards, then read back each document's size, checksum and position.

    Shards are balanced by byte size, so assignments are not guaranteed to be stable when a shard is added.
    """
    folder = f"{scratch_folder(spark, 'shards')}/documents"
    write_shards(table(spark, sf_dir, "documents"), folder, NUM_SHARDS)
    return read_shard_positions(spark, folder).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(table(spark, sf_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
