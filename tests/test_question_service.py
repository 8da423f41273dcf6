"""Test SQL generation for questions and result-based SQL evaluation. Questions, statements and bodies are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace

import duckdb
import pytest

from tests.support import format_rows
from tillhouse.errors import InvalidQuestionError
from tillhouse.jobs import statements
from tillhouse.jobs.marts import rebuild_marts
from tillhouse.jobs.silver import load_batch
from tillhouse.model import DAILY_CHANNEL, REPEAT_CATEGORY, TableSpec
from tillhouse.plans.questions import Question
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.question_files import read_questions, write_questions

HOT_CUSTOMER_ID = "0" * 32


def make_duckdb_runner(marts):
    """Return a function that runs SQL against the marts in DuckDB and returns the rows, or None if the query fails."""
    connection = duckdb.connect()
    connection.execute(
        "ATTACH ':memory:' AS lake; CREATE SCHEMA lake.mart; USE lake.mart"
    )
    for mart in marts:
        connection.register("stored", mart.read().toArrow())
        connection.execute(f"CREATE TABLE {mart.spec.name} AS FROM stored")

    def run_query(sql: str) -> Counter | None:
        try:
            return Counter(
                tuple(sorted(map(str, row)))
                for row in connection.execute(sql).fetchall()
            )
        except duckdb.Error:
            return None

    return run_query


def test_questions_round_trip_through_json_array_files(spark, datasets, tmp_path):
    questions_df = Dataset(spark, datasets["odd"]).table("bi_questions")
    write_questions(questions_df, str(tmp_path), per_file=50)
    assert [
        type(json.loads(file.read_text("utf-8"))) for file in tmp_path.glob("part-*")
    ] == [list] * 4
    loaded_df = read_questions(spark, str(tmp_path))
    assert format_rows(loaded_df) == format_rows(questions_df, *loaded_df.columns)


@pytest.mark.parametrize(
    ("question", "spec"),
    [
        (Question("q", ["margin"]), DAILY_CHANNEL),
        (Question("q", ["revenue"], customer_id="c"), DAILY_CHANNEL),
        (Question("q", ["repeat_revenue"], day="2020-01-01"), REPEAT_CATEGORY),
    ],
)
def test_rejects_question_unsupported_by_mart(question, spec):
    with pytest.raises(InvalidQuestionError, match=spec.name):
        question.condition(spec)


def test_query_on_large_mart_uses_multiple_partitions(spark, warehouse):
    mart = warehouse.table(TableSpec("mart.digests", {"digest": "string"}))
    mart.replace(spark.range(400_000).selectExpr("sha2(string(id), 256) AS digest"))
    assert (
        statements._Sandbox([mart], "lake")
        ._query("SELECT * FROM digests")
        .rdd.getNumPartitions()
        > 2
    )
