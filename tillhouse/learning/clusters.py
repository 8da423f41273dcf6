"""K-means customer clustering, for comparison with the rule-based RFM segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, greatest, lit, log1p

from tillhouse.functions.attributes import RFM_SEGMENTS
from tillhouse.operators.kmeans import refine_clusters, standardize
from tillhouse.plans.marts import rfm_monthly, rfm_snapshot_dates
from tillhouse.sources.scratch import materialize


def customer_clusters(sales: DataFrame) -> DataFrame:
    """Return each customer's latest RFM profile with a ``cluster_no`` from k-means seeded with the RFM segments."""
    latest_snapshot = rfm_monthly(
        sales.dropna(subset="customer_id"), rfm_snapshot_dates(sales)[-1:]
    )
    profiles = latest_snapshot.drop("snapshot_month")
    features = {
        "_recency": col("recency_days").cast("double"),
        "_frequency": log1p("frequency_365d"),
        "_spend": log1p(greatest("monetary_365d", lit(0))),
    }
    scaled_profiles = standardize(
        materialize(profiles.withColumns(features)), list(features)
    )
    segment_no = (array_position(lit(list(RFM_SEGMENTS)), col("rfm_segment")) - 1).cast(
        "int"
    )
    cluster_no = refine_clusters(
        scaled_profiles, list(features), segment_no, k=len(RFM_SEGMENTS)
    )
    return scaled_profiles.select(*profiles.columns, cluster_no.alias("cluster_no"))
