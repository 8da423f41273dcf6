"""Score document toxicity from abusive clauses, and fit the grammar to a labelled sample of a corpus."""

from __future__ import annotations

import heapq
import math
import statistics
from collections.abc import Callable, Iterable
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    broadcast,
    col,
    desc,
    exp,
    explode,
    flatten,
    lit,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from tillhouse.llm.abuse_grammar import WORD_CLASSES, Grammar, tokens
from tillhouse.llm.batches import map_text_batches
from tillhouse.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

# Documents scoring at or above this value are classified as toxic.
THRESHOLD = 0.5
# Maximum number of labelled documents used to fit a grammar.
SAMPLE_ROWS = 20_000

# Limit the clauses per score so that harmless mentions in a long text do not add up to a false positive.
_MAX_SCORED_CLAUSES = 3

# Priors: the expected number of insult words in a corpus, and the probability that a text containing one is toxic.
_EXPECTED_CUES, _CUE_PRECISION = 50, 0.95
_VOTES_PER_DOCUMENT = 5
_MIN_WEIGHT = 0.05
_UNTARGETED_WEIGHTS = [step / 20 for step in range(1, 20)]

_CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "reading": pa.string(),
        "weight": pa.float64(),
    }
)
_TOXICITY_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "clauses": pa.list_(_CLAUSE_TYPE)}
)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add all matched ``clauses`` and a ``score``: the probability that any of the top three by weight is abusive.

    The score depends only on the text and needs no shuffle. All rows are kept. A null or empty text has no clauses and
    scores 0.
    """
    return with_struct_fields(docs, _toxicity_column(docs, grammar))


def drop_toxic(
    docs: DataFrame, grammar: Grammar, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    tmp_col = unique_column_name(docs, "verdict")
    return (
        docs.withColumn(tmp_col, _toxicity_column(docs, grammar))
        .filter(col(tmp_col)["score"] < threshold)
        .drop(tmp_col)
    )


def fit_grammar(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> Grammar:
    """Learn corpus-specific insults, in any language, and the weight of untargeted insults.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The ``sample_rows`` labelled ids with the lowest hashes are used,
    which also bounds the data broadcast and collected. Null labels are ignored and texts are deduplicated, with
    conflicting labels resolved to toxic. Returns the default grammar unless the sample contains both classes.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"]).select(
        "doc_id", col("toxic").cast("int")
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(sample_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = materialize(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))
    base_rate = sample.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return Grammar()

    distinct_words = map_text_batches(
        sample, lambda: _distinct_words, pa.list_(pa.string())
    )
    tokenized = materialize(
        sample.select(
            xxhash64("text").alias("document"), "toxic", distinct_words.alias("cues")
        )
    )
    # A toxic document that contains a built-in insult is not evidence that its other words are insults.
    is_explained = (col("toxic") == 1) & arrays_overlap(
        "cues", lit(WORD_CLASSES["insult"].split())
    )
    occurrences = tokenized.filter(~is_explained).select(
        "document", "toxic", explode("cues").alias("cue")
    )
    grammar = Grammar(_learn_cue_weights(occurrences, base_rate))
    return replace(grammar, untargeted_insult=_fit_untargeted_weight(sample, grammar))


def _toxicity_column(docs: DataFrame, grammar: Grammar) -> Column:
    def score_text(text: str) -> tuple:
        clauses = list(grammar.clauses(text))
        return _combine_weights(clause.weight for clause in clauses), clauses

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [score_text(text) for text in texts.to_pylist()], _TOXICITY_RESULT_TYPE
        )

    return map_text_batches(docs, lambda: score_batch, _TOXICITY_RESULT_TYPE)


def _combine_weights(weights: Iterable[float]) -> float:
    return 1.0 - math.prod(
        1.0 - weight for weight in heapq.nlargest(_MAX_SCORED_CLAUSES, weights)
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(dict.fromkeys(tokens(text))) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _learn_cue_weights(occurrences: DataFrame, base_rate: float) -> dict[str, float]:
    """Weight each cue by the posterior probability that it is an insult, times the toxic fraction of its documents.

    Near-duplicates of one toxic text would make all of its rare words look like insults. To prevent this, each toxic
    document votes only for its top few cues by evidence, and cues with no votes are dropped as explained by those.
    """
    toxic, total = F.sum("toxic"), F.count("*")
    evidence = toxic * math.log(_CUE_PRECISION / base_rate) + (
        total - toxic
    ) * math.log(1 - _CUE_PRECISION)
    cue_stats = materialize(
        occurrences.groupBy("cue").agg(
            evidence.alias("evidence"), (toxic / total).alias("share")
        )
    )
    prior_odds = _EXPECTED_CUES / (_EXPECTED_CUES + cue_stats.count())
    weight = col("share") / (1 + exp(-col("evidence")) / prior_odds)
    candidates = cue_stats.withColumn("weight", weight).filter(
        col("weight") >= _MIN_WEIGHT
    )

    rank = row_number().over(
        Window.partitionBy("document").orderBy(desc("evidence"), "cue")
    )
    ranked = (
        occurrences.filter(col("toxic") == 1)
        .join(candidates, "cue")
        .withColumn("rank", rank)
    )
    return dict(
        ranked.filter(col("rank") <= _VOTES_PER_DOCUMENT)
        .select("cue", "weight")
        .distinct()
        .collect()
    )


def _fit_untargeted_weight(sample: DataFrame, grammar: Grammar) -> float:
    """Grid-search the untargeted insult weight that misclassifies the fewest documents, taking the median on ties."""
    readings = {
        attack: f"{attack}+untargeted" for attack in ("insult", "insult+heaped")
    }

    def top_weights(predicate: Callable[[Column], Column]) -> Column:
        matching = F.filter("clauses", lambda clause: predicate(clause["reading"]))
        return F.slice(
            sort_array(matching["weight"], asc=False), 1, _MAX_SCORED_CLAUSES
        )

    scored = score_toxicity(sample, grammar).select(
        "toxic",
        array(
            *(top_weights(lit(reading).eqNullSafe) for reading in readings.values())
        ).alias("untargeted"),
        top_weights(lambda reading: ~reading.isin(*readings.values())),
    )
    documents = scored.filter(size(flatten("untargeted")) > 0).collect()

    def count_errors(weight: float) -> int:
        candidate = replace(grammar, untargeted_insult=weight)
        scales = [
            candidate.untargeted[attack] / grammar.untargeted[attack]
            for attack in readings
        ]

        def is_misclassified(
            toxic: int, untargeted: list[list[float]], other_weights: list[float]
        ) -> bool:
            rescaled = (
                scale * w
                for scale, weights in zip(scales, untargeted, strict=True)
                for w in weights
            )
            return (_combine_weights([*rescaled, *other_weights]) >= THRESHOLD) != toxic

        return sum(is_misclassified(*document) for document in documents)

    error_counts = {weight: count_errors(weight) for weight in _UNTARGETED_WEIGHTS}
    best_weights = [
        weight
        for weight, count in error_counts.items()
        if count == min(error_counts.values())
    ]
    return (
        statistics.median_low(best_weights) if documents else grammar.untargeted_insult
    )
