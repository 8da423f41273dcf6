"""Semantic layer queries, including the control questions that the layer must answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.answers import answer_requests
from tillhouse.plans.marts import (
    CATEGORY_MART,
    CHANNEL_MART,
    REPEAT_MART,
    RFM_MART,
    SEGMENT_MART,
    Mart,
)
from tillhouse.plans.questions import (
    CONTROL_QUESTIONS,
    answer_questions,
    filter_sales_for_questions,
)
from tillhouse.plans.semantic import column_catalog, with_verdicts
from tillhouse.queries.inputs import publish_marts, derive_star_schema
from tillhouse.sources.dataset import Dataset


def semantic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each documented mart column with its data type, description, grain membership and request count."""
    dataset = Dataset(spark, data_dir)
    return column_catalog(
        dataset.table("semantic_models"), dataset.table("bi_questions")
    )


def semantic_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each structured request against the semantic models without querying a mart."""
    dataset = Dataset(spark, data_dir)
    validation_df = with_verdicts(
        dataset.table("bi_questions"), dataset.table("semantic_models")
    )
    return validation_df.select("question_id", "model_name", "unknown_cnt", "verdict")


def semantic_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all valid structured requests from the stored marts."""
    dataset = Dataset(spark, data_dir)
    return answer_requests(
        dataset.table("bi_questions"),
        dataset.table("semantic_models"),
        publish_marts(spark, data_dir),
    )


def _answer_control_questions(
    spark: SparkSession, data_dir: str, mart: Mart
) -> DataFrame:
    star_schema = derive_star_schema(spark, data_dir)
    questions = CONTROL_QUESTIONS[mart.spec.name]
    if mart.spec.month_of == "sale_month":
        star_schema.sales = filter_sales_for_questions(star_schema.sales, questions)
    return answer_questions(mart.query(star_schema), mart.spec, questions)


def bi_daily_channel_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the six control questions on daily sales by channel."""
    return _answer_control_questions(spark, data_dir, CHANNEL_MART)


def bi_monthly_category_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the six control questions on monthly sales by category."""
    return _answer_control_questions(spark, data_dir, CATEGORY_MART)


def bi_customer_segment_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the six control questions on monthly sales by customer segment."""
    return _answer_control_questions(spark, data_dir, SEGMENT_MART)


def bi_repeat_purchase_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the six control questions on repeat purchases."""
    return _answer_control_questions(spark, data_dir, REPEAT_MART)


def bi_customer_rfm_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the six control questions on a single customer's RFM profile."""
    return _answer_control_questions(spark, data_dir, RFM_MART)
