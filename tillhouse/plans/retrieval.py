"""Batch retrieval of the context that a text-to-SQL service uses to generate queries."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.operators.similarity import (
    is_valid_embedding,
    find_most_similar_earlier,
    find_nearest_entries,
)

EMBEDDING_DIMENSIONS = 64

# The service's retrieval settings: top-k limits per entry kind and minimum similarity scores.
SCHEMA_QUOTAS = {"table": 10, "column": 100}
EXAMPLE_QUOTAS = {"sql_pair": 10, "instruction": 10}
EXAMPLE_MIN_SCORE = 0.7
PAST_QUESTION_MIN_SCORE = 0.9


def retrieve_context(
    questions: DataFrame,
    entries: DataFrame,
    quotas: Mapping[str, int],
    min_score: float = -math.inf,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Return the most similar entries of each kind for each question. Rows without a valid embedding are excluded."""
    is_valid = is_valid_embedding(dimensions)
    return find_nearest_entries(
        questions.filter(is_valid),
        entries.filter(is_valid),
        "question_id",
        quotas,
        min_score,
    )


def match_past_questions(
    questions: DataFrame,
    min_score: float = PAST_QUESTION_MIN_SCORE,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Match each question to the most similar earlier question, if it is similar enough to reuse the answer."""
    valid_questions = questions.filter(is_valid_embedding(dimensions))
    matches = find_most_similar_earlier(
        valid_questions, "question_id", ["asked_at", "question_id"], min_score
    )
    return matches.withColumnRenamed("earlier", "past_question_id")
