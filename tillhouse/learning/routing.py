"""Route questions to the data mart that should answer them.

An ensemble averages the class probabilities of an embedding classifier and a bag-of-words classifier. They are
trained independently, so either can still predict when the other's input is missing.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract_all,
    when,
    zip_with,
)

from tillhouse.operators.similarity import is_valid_embedding
from tillhouse.operators.sizing import ensure_parallelism
from tillhouse.plans.retrieval import EMBEDDING_DIMENSIONS
from tillhouse.session import run_concurrently

_NUM_HASH_FEATURES = 4096


def route_questions(
    history: DataFrame, questions: DataFrame, models: DataFrame
) -> DataFrame:
    """Add ``predicted_mart`` and ``confidence`` to ``questions``.

    Trains on the ``history`` questions whose target mart is listed in ``models``. If there are none, both columns
    are null.
    """
    labels = (
        history.select("target_mart")
        .distinct()
        .intersect(models.select("table_reference"))
    )
    marts = sorted(row.target_mart for row in labels.collect())
    if len(marts) < 2:
        default_mart, confidence = (marts[0], 1.0) if marts else (None, None)
        return questions.select(
            "*",
            lit(default_mart).cast("string").alias("predicted_mart"),
            lit(confidence).cast("double").alias("confidence"),
        )

    label = array_position(lit(marts), col("target_mart")) - 1
    train_df = _with_features(
        history.filter(col("target_mart").isin(marts))
    ).withColumn("label", label)
    probability_only = {"predictionCol": "", "rawPredictionCol": ""}
    classifiers = [
        LogisticRegression(
            featuresCol="_unit",
            probabilityCol="_by_unit",
            regParam=0.01,
            maxIter=10,
            **probability_only,
        ),
        NaiveBayes(
            featuresCol="_hashed",
            probabilityCol="_by_words",
            smoothing=0.05,
            **probability_only,
        ),
    ]
    fitted = run_concurrently(
        history.sparkSession,
        *(partial(classifier.fit, train_df) for classifier in classifiers),
    )
    probabilities = [
        vector_to_array(col(model.getProbabilityCol())) for model in fitted
    ]
    return (
        PipelineModel(fitted)
        .transform(_with_features(questions))
        .withColumn("_chances", zip_with(*probabilities, lambda x, y: (x + y) / 2))
        .select(
            *questions.columns,
            get(
                lit(marts), array_position("_chances", array_max("_chances")) - 1
            ).alias("predicted_mart"),
            array_max("_chances").alias("confidence"),
        )
    )


def _with_features(questions: DataFrame) -> DataFrame:
    """Add ``_unit`` (normalized embedding, all zeros if invalid) and ``_hashed`` (hashed words of the full text)."""
    embedding = when(
        is_valid_embedding(EMBEDDING_DIMENSIONS), col("embedding")
    ).otherwise(array_repeat(lit(0.0), EMBEDDING_DIMENSIONS))
    words = regexp_extract_all(
        lower(coalesce("question", lit(""))), lit(r"(?U)\b\p{L}+\b"), 0
    )
    pipeline = PipelineModel(
        [
            Normalizer(inputCol="_numbers", outputCol="_unit"),
            HashingTF(
                inputCol="_words",
                outputCol="_hashed",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
        ]
    )
    return pipeline.transform(
        ensure_parallelism(questions).withColumns(
            {"_numbers": array_to_vector(embedding), "_words": words}
        )
    )
