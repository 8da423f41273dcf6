"""Customer churn prediction using logistic regression on each customer's trailing year of sales."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    when,
)

from tillhouse.functions.dates import date_value
from tillhouse.plans.silver import newest_sale_date, sales_between
from tillhouse.sources.scratch import materialize

HISTORY_DAYS = 365
FEATURES = (
    "sqrt(recency_days)",
    "log1p(frequency_365d)",
    "log1p(shopping_days)",
    "log1p(recent_shopping_days)",
    "sqrt(oldest_sale_days)",
)


def lapse_forecast(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predict each recent customer's probability of making no purchase within ``horizon_days`` of the latest sale."""
    return _predict(sales, date_value(newest_sale_date(sales)), horizon_days).drop(
        "has_lapsed"
    )


def backtest_churn(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Return the forecast as of ``horizon_days`` before the latest sale, together with the actual outcomes."""
    return _predict(
        sales, date_sub(date_value(newest_sale_date(sales)), horizon_days), horizon_days
    )


def _predict(sales: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    """Score customers as of ``cutoff``, training on the preceding horizon to avoid label leakage."""
    probability = fit_churn_model(
        build_customer_outcomes(sales, date_sub(cutoff, horizon_days), horizon_days)
    )
    return build_customer_outcomes(sales, cutoff, horizon_days).select(
        "customer_id",
        "recency_days",
        "frequency_365d",
        "has_lapsed",
        probability.alias("lapse_probability"),
    )


def build_customer_outcomes(
    sales: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Build features and the ``has_lapsed`` churn label for each customer with a sale in the year up to ``cutoff``."""
    is_past = col("age") >= 0
    return (
        sales_between(
            sales, date_sub(cutoff, HISTORY_DAYS - 1), date_add(cutoff, horizon_days)
        )
        .dropna(subset="customer_id")
        .groupBy(
            "customer_id", greatest(datediff(cutoff, "sale_date"), lit(-1)).alias("age")
        )
        .count()
        .groupBy("customer_id")
        .agg(
            F.min(when(is_past, col("age"))).alias("recency_days"),
            F.sum(when(is_past, col("count"))).alias("frequency_365d"),
            count_if(is_past).alias("shopping_days"),
            count_if(is_past & (col("age") < horizon_days)).alias(
                "recent_shopping_days"
            ),
            F.max("age").alias("oldest_sale_days"),
            bool_and(is_past).alias("has_lapsed"),
        )
        .filter(col("shopping_days") > 0)
    )


def fit_churn_model(outcomes: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over ``build_customer_outcomes`` rows.

    Falls back to the Laplace-smoothed churn rate if the training data is empty or has only one class.
    """
    features = [expr(feature) for feature in FEATURES]
    label = col("has_lapsed").cast("double").alias("label")
    training_df = materialize(
        outcomes.select(label, array_to_vector(array(features)).alias("features"))
    )
    total_count, churned_count = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if churned_count in (0, total_count):
        return lit((churned_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training_df)
    # Round the coefficients so that predictions do not depend on the order in which partitions were summed.
    terms = [
        feature * round(float(weight), 6)
        for feature, weight in zip(features, model.coefficients, strict=True)
    ]
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 6)))))
