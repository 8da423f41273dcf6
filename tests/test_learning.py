"""Tests comparing approximate aggregates with exact results, and ML models with holdout data and simple baselines."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit, when

from tests.support import (
    format_rows,
    assert_matches_sql,
    assert_same_rows,
    line,
    run_sql,
    sales,
)
from tillhouse.learning.clusters import customer_clusters
from tillhouse.learning.lapse import backtest_churn, lapse_forecast
from tillhouse.learning.recommendations import (
    current_recommendations,
    holdout_recommendations,
)
from tillhouse.learning.routing import route_questions
from tillhouse.plans.silver import newest_sale_date
from tillhouse.queries import customers
from tillhouse.queries.inputs import derive_star_schema
from tillhouse.queries.marts_sql import RFM_MONTHLY
from tillhouse.queries.silver_sql import SALES
from tillhouse.sources.dataset import Dataset


@pytest.fixture(scope="module")
def larger_sample(data_root) -> str:
    """Return the path to a dataset with enough customers and questions to measure model accuracy."""
    return str(data_root / "sf0.01")


def sales_with_cutoff_sql(days: int) -> str:
    return f"(SELECT *, max(sale_date) OVER () - {days} AS cutoff FROM ({SALES}))"


def get_sales_until_cutoff(sales_df, days: int):
    """Return sales dated at least ``days`` days before the latest sale date."""
    return sales_df.where(
        col("sale_date") <= newest_sale_date(sales_df) - timedelta(days)
    )


def assert_buyer_estimates_accurate(spark, data_dir) -> None:
    exact_counts = run_sql(
        data_dir,
        f"""SELECT kind, date_trunc(kind, sale_date)::DATE, sales_channel_id, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['week', 'month', 'year']) AS kind FROM ({SALES})) GROUP BY ALL""",
    ).fetchall()
    estimates = {
        row[:4]: row.buyers_estimate
        for row in customers.approx_buyers_rollup(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for *key, buyer_count in exact_counts:
        assert abs(estimates[tuple(key)] - buyer_count) <= (
            max(0.05 * buyer_count, 2) if buyer_count else 0
        )


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    assert_buyer_estimates_accurate(spark, data_dir)


def test_buyer_estimates_are_within_five_percent_at_high_cardinality(spark, data_root):
    assert_buyer_estimates_accurate(spark, str(data_root / "sf0.1"))


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    measures = (
        "recency_days::DECIMAL(18, 4), frequency_365d::DECIMAL(18, 4), monetary_365d"
    )
    sql = f"""SELECT (snapshot_month, measure), list(value ORDER BY value)
        FROM (UNPIVOT ({RFM_MONTHLY}) ON {measures} INTO NAME measure VALUE value)
        WHERE customer_id IS NOT NULL GROUP BY snapshot_month, measure"""
    sorted_values = dict(run_sql(data_dir, sql).fetchall())
    quantiles = customers.approx_rfm_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in quantiles) == sorted(
        (*key, pct) for key in sorted_values for pct in (20, 40, 60, 80)
    )
    for snapshot, measure, pct, count, quantile in quantiles:
        values = sorted_values[snapshot, measure]
        ranks = range(
            bisect_left(values, quantile) + 1, bisect_right(values, quantile) + 1
        )
        assert count == len(values) and any(
            abs(rank - count * pct / 100) <= count / 100 + 1 for rank in ranks
        )


def assert_good_clustering(clusters_pdf: pd.DataFrame) -> None:
    spend = clusters_pdf.monetary_365d.astype(float).fillna(0).clip(lower=0)
    features = pd.concat(
        [
            clusters_pdf.recency_days,
            np.log1p(clusters_pdf.frequency_365d),
            np.log1p(spend),
        ],
        axis=1,
    )
    features = ((features - features.mean()) / features.std(ddof=0)).loc[
        :, features.nunique() > 1
    ]

    def compute_inertia(labels) -> float:
        return (
            np.square(features - features.groupby(labels).transform("mean"))
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(clusters_pdf.cluster_no).mean()
    nearest_centroid = (
        np.square(features.to_numpy()[:, None] - centroids.to_numpy())
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_centroid == clusters_pdf.cluster_no).mean() >= 0.98
    assert compute_inertia(clusters_pdf.cluster_no) <= compute_inertia(
        clusters_pdf.rfm_segment
    )


def test_every_customer_in_latest_snapshot_is_assigned_a_cluster(spark, data_dir):
    clusters_df = customers.rfm_customer_clusters(spark, data_dir).where(
        "cluster_no BETWEEN 0 AND 3"
    )
    sql = f"""SELECT * EXCLUDE (snapshot_month) FROM ({RFM_MONTHLY})
        QUALIFY snapshot_month = max(snapshot_month) OVER () AND customer_id IS NOT NULL"""
    assert_matches_sql(clusters_df.drop("cluster_no"), data_dir, sql)


def test_clusters_beat_rule_based_segments_regardless_of_partitioning(
    spark, larger_sample
):
    sales_df = derive_star_schema(spark, larger_sample).sales
    clusters_df = customer_clusters(sales_df)
    assert_good_clustering(clusters_df.toPandas())
    assert format_rows(customer_clusters(sales_df.repartition(5))) == format_rows(
        clusters_df
    )


def test_finds_four_clusters_within_single_rfm_segment(spark):
    lines = [
        line(date(2020, 1, 1 + i % 31), f"c{i}", price=i**2 - 5) for i in range(150)
    ]
    assert_good_clustering(
        customer_clusters(
            sales(spark, [*lines, line("2020-01-01", price=None)])
        ).toPandas()
    )


def test_every_recent_customer_gets_a_churn_probability(spark, data_dir):
    predictions_df = customers.customer_lapse_prediction(spark, data_dir).where(
        "lapse_probability BETWEEN 0 AND 1"
    )
    sql = f"""SELECT customer_id, (min(cutoff - sale_date) FILTER (sale_date <= cutoff))::INT AS recency_days,
            count(*) FILTER (sale_date <= cutoff) AS frequency_365d, bool_and(sale_date <= cutoff) AS has_lapsed
        FROM {sales_with_cutoff_sql(90)} WHERE customer_id IS NOT NULL AND cutoff - sale_date < 365
        GROUP BY customer_id HAVING frequency_365d > 0"""
    assert_matches_sql(predictions_df.drop("lapse_probability"), data_dir, sql)


def test_churn_model_is_calibrated_and_beats_recency_baseline_without_data_leakage(
    spark, larger_sample
):
    sales_df = derive_star_schema(spark, larger_sample).sales
    backtest_df = backtest_churn(sales_df)
    backtest_pdf = backtest_df.toPandas()

    def compute_roc_auc(score: pd.Series) -> float:
        churned = backtest_pdf.has_lapsed
        return (score.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum()

    assert compute_roc_auc(backtest_pdf.lapse_probability) > compute_roc_auc(
        backtest_pdf.recency_days
    )
    assert backtest_pdf.lapse_probability.mean() == pytest.approx(
        backtest_pdf.has_lapsed.mean(), abs=0.1
    )
    assert_same_rows(
        lapse_forecast(get_sales_until_cutoff(sales_df, 90)).collect(),
        backtest_df.drop("has_lapsed").collect(),
    )


def test_every_customer_gets_top_k_known_articles_ranked_by_affinity(spark, data_dir):
    train_sql = f"FROM {sales_with_cutoff_sql(28)} WHERE sale_date <= cutoff AND customer_id || article_id IS NOT NULL"
    train_pairs = run_sql(
        data_dir, f"SELECT customer_id, article_id {train_sql}"
    ).fetchall()
    known_articles = {article for _, article in train_pairs}
    recs_by_customer = defaultdict(list)
    for customer, *rec in sorted(
        customers.article_recommendations(spark, data_dir).collect()
    ):
        recs_by_customer[customer].append(rec)
    assert set(recs_by_customer) == {customer for customer, _ in train_pairs}
    for ranks, article_ids, affinities in (
        zip(*recs, strict=True) for recs in recs_by_customer.values()
    ):
        assert ranks == tuple(range(1, min(12, len(known_articles)) + 1))
        assert len(known_articles.intersection(article_ids)) == len(ranks)
        assert np.isfinite(affinities).all() and list(affinities) == sorted(
            affinities, reverse=True
        )


def test_recommendations_beat_popularity_baseline_without_data_leakage(
    spark, larger_sample
):
    base_sql = (
        f"FROM {sales_with_cutoff_sql(28)} WHERE customer_id || article_id IS NOT NULL"
    )
    holdout_pairs = set(
        run_sql(
            larger_sample,
            f"SELECT customer_id, article_id {base_sql} AND sale_date > cutoff",
        ).fetchall()
    )
    best_sellers_sql = f"SELECT article_id {base_sql} AND sale_date <= cutoff GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 12"
    best_sellers = {
        article for (article,) in run_sql(larger_sample, best_sellers_sql).fetchall()
    }
    sales_df = derive_star_schema(spark, larger_sample).sales
    recommendations = holdout_recommendations(sales_df).collect()
    hits = sum(
        (row.customer_id, row.article_id) in holdout_pairs for row in recommendations
    )
    assert hits > sum(article in best_sellers for _, article in holdout_pairs)
    assert_same_rows(
        current_recommendations(get_sales_until_cutoff(sales_df, 28)).collect(),
        recommendations,
    )


@pytest.mark.parametrize(
    ("hidden", "accuracy"), [([], 0.95), (["question"], 0.9), (["embedding"], 0.8)]
)
def test_routing_meets_accuracy_threshold_on_holdout_questions(
    spark, larger_sample, hidden, accuracy
):
    questions_df, models_df = map(
        Dataset(spark, larger_sample).table, ["bi_questions", "semantic_models"]
    )
    is_holdout = col("asked_at") >= datetime(2021, 2, 15)
    labelled_df = questions_df.where(is_holdout).join(
        models_df, col("target_mart") == col("table_reference")
    )
    unlabelled_df = labelled_df.withColumns(
        {name: when(lit(False), col(name)) for name in ["target_mart", *hidden]}
    )
    routed_df = route_questions(
        questions_df.where(~is_holdout), unlabelled_df, models_df
    )
    assert (
        routed_df.agg(
            avg((col("predicted_mart") == col("table_reference")).cast("int"))
        ).first()[0]
        >= accuracy
    )
