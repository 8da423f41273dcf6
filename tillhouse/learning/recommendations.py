"""Article recommendations based on customer-article purchase aggregates.

The affinity score estimates the probability that a customer buys an article within the horizon. It is the sum of
two learned rates: the article's recent popularity across all customers, and the repurchase rate for pairs with
similar frequency and recency. Only previously purchased articles and best sellers can rank highest, so scoring
just these candidates gives the exact top-k. The cost scales with the aggregates rather than with the cross join
of customers and articles.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    floor,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import date_value
from tillhouse.model import PAIR_KEY
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.silver import newest_sale_date
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Pairs are bucketed by line count and age on a log scale, so there are at most a few hundred buckets.
_REPEAT_BUCKET_COLUMNS = ("depth", "staleness")
# Pseudo-count of non-repurchased pairs added to each bucket, to smooth the repeat rate of sparse buckets.
_PRIOR_PAIRS = 5
_WEIGHT_BITS = 24


def current_recommendations(
    sales: DataFrame, k: int = 12, horizon_days: int = 28
) -> DataFrame:
    """Return recommendations for the ``horizon_days`` after the latest sale."""
    return recommend(sales, date_value(newest_sale_date(sales)), k, horizon_days)


def holdout_recommendations(
    sales: DataFrame, k: int = 12, horizon_days: int = 28
) -> DataFrame:
    """Return recommendations as of ``horizon_days`` before the latest sale, holding out later sales for evaluation."""
    cutoff = date_sub(date_value(newest_sale_date(sales)), horizon_days)
    return recommend(sales, cutoff, k, horizon_days)


def recommend(
    sales: DataFrame, cutoff: Column, k: int = 12, horizon_days: int = 28
) -> DataFrame:
    """Return the top ``k`` articles, with ``place`` and ``affinity``, per customer with a purchase by ``cutoff``."""
    purchase_history = materialize(
        _aggregate_purchase_history(cutoff, sales, horizon_days)
    )
    customers, popularity, repeat_rates = run_concurrently(
        sales.sparkSession,
        partial(materialize, purchase_history.select("customer_id").distinct()),
        partial(
            materialize, _compute_decayed_popularity(purchase_history, horizon_days)
        ),
        partial(materialize, _compute_repeat_rates(purchase_history, horizon_days)),
    )
    base_scores = popularity.select(
        "article_id", (col("buyers") / max(customers.count(), 1)).alias("affinity")
    )
    best_sellers = base_scores.orderBy(desc("affinity"), "article_id").limit(k)
    pair_buckets = purchase_history.select(*PAIR_KEY, *_repeat_bucket("lines", "age"))
    candidates = (
        join_dimension(
            join_dimension(pair_buckets, base_scores, "article_id"),
            repeat_rates,
            _REPEAT_BUCKET_COLUMNS,
            "left",
        )
        .select(
            *PAIR_KEY, (col("affinity") + zeroifnull("repeat_rate")).alias("affinity")
        )
        .filter(col("affinity") >= best_sellers.agg(F.min("affinity")).scalar())
    )

    # Both arrays hold at most k items. Negate affinity so they sort by descending score, then by article.
    scored_items = collect_list(
        struct((-col("affinity")).alias("negated"), "article_id")
    )
    top_repurchases = (
        _top_k_per_customer(candidates, k)
        .groupBy("customer_id")
        .agg(scored_items.alias("own"))
    )
    other_popular = F.filter(
        "popular", lambda item: ~array_contains("own.article_id", item["article_id"])
    )
    return (
        customers.join(top_repurchases, "customer_id", "left")
        .withColumns(
            {
                "own": coalesce("own", array()),
                "popular": best_sellers.agg(scored_items).scalar(),
            }
        )
        .select(
            "customer_id",
            posexplode(F.slice(sort_array(concat("own", other_popular)), 1, k)),
        )
        .selectExpr(
            "customer_id",
            "pos + 1 AS place",
            "col.article_id",
            "abs(col.negated) AS affinity",
        )
    )


def _aggregate_purchase_history(
    cutoff: Column, sales: DataFrame, horizon_days: int
) -> DataFrame:
    """Compute each pair's line count and days since last purchase, as of the cutoff and one horizon earlier."""
    age = datediff(cutoff, "sale_date")
    is_earlier = age >= horizon_days
    return (
        sales.dropna(subset=PAIR_KEY)
        .filter(col("sale_date") <= cutoff)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("lines"),
            F.min(age).alias("age"),
            count_if(is_earlier).alias("earlier_lines"),
            F.min(when(is_earlier, age - horizon_days)).alias("earlier_age"),
        )
    )


def _repeat_bucket(lines_col: str, age_col: str) -> list[Column]:
    return [
        floor(2 * log2(lines_col)).alias("depth"),
        floor(log2(1 + col(age_col) / 30)).alias("staleness"),
    ]


def _compute_repeat_rates(purchase_history: DataFrame, horizon_days: int) -> DataFrame:
    """Compute the smoothed share of pairs repurchased in the last horizon, by their bucket one horizon ago."""
    return (
        purchase_history.filter(col("earlier_lines") > 0)
        .groupBy(*_repeat_bucket("earlier_lines", "earlier_age"))
        .agg(
            (count_if(col("age") < horizon_days) / (count("*") + _PRIOR_PAIRS)).alias(
                "repeat_rate"
            )
        )
    )


def _compute_decayed_popularity(
    purchase_history: DataFrame, horizon_days: int
) -> DataFrame:
    """Compute each article's ``buyers`` per horizon, exponentially decayed with a half-life of one horizon.

    Weights are summed as integers so that ties are deterministic regardless of partitioning.
    """
    decay_steps = least(floor(col("age") / horizon_days) + 1, lit(_WEIGHT_BITS)).cast(
        "int"
    )
    weight = call_function("shiftright", lit(1 << _WEIGHT_BITS), decay_steps)
    return purchase_history.groupBy("article_id").agg(
        (F.sum(weight) / (1 << _WEIGHT_BITS)).alias("buyers")
    )


def _top_k_per_customer(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per customer. Spark also applies the limit within each task before the shuffle."""
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("affinity"), "article_id"
    )
    return candidates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )
