"""Read and write evaluation questions as JSON files, each containing one array of question objects."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, pmod, struct, to_json, xxhash64

from tillhouse.model import to_ddl

QUESTION_FIELDS = {
    "id": "string",
    "question": "string",
    "target_mart": "string",
    "expected_columns": "array<string>",
}


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Read questions from a file or folder, renaming ``id`` to ``question_id``. Fails on a malformed file."""
    reader = spark.read.schema(to_ddl(QUESTION_FIELDS)).options(
        multiLine=True, mode="FAILFAST"
    )
    return reader.json(path).withColumnRenamed("id", "question_id")


def write_questions(questions_df: DataFrame, path: str, per_file: int = 10_000) -> None:
    """Append questions to a folder. JSON array files are not splittable, so each holds about ``per_file`` questions."""
    file_index = pmod(
        xxhash64("id"), lit(max(1, math.ceil(questions_df.count() / per_file)))
    )
    grouped_by_file = questions_df.withColumnRenamed("question_id", "id").groupBy(
        file_index
    )
    json_df = grouped_by_file.agg(
        to_json(collect_list(struct(*QUESTION_FIELDS))).alias("array")
    ).select("array")
    json_df.write.mode("append").option("maxRecordsPerFile", 1).text(path)
