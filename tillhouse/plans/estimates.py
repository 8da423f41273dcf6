"""Approximate metrics from mergeable, bounded-size sketches, where exact results would shuffle every customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import explode_periods
from tillhouse.model import AMOUNT, TableSpec

BUYER_SKETCHES = TableSpec(
    "mart.daily_buyer_sketches",
    {
        "sale_date": "date",
        "sales_channel_id": "int",
        "items_sold": "bigint",
        "buyers": "binary",
    },
    key=("sale_date", "sales_channel_id"),
)

RFM_MEASURES = ("recency_days", "frequency_365d", "monetary_365d")


def build_buyer_sketches(sales: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per day and channel. The default uses 8 KiB with about 0.8% error."""
    buyer_hash = when(col("customer_id").isNotNull(), xxhash64("customer_id"))
    return sales.groupBy(*BUYER_SKETCHES.key).agg(
        count("*").alias("items_sold"),
        hll_sketch_agg(buyer_hash, log2_registers).alias("buyers"),
    )


def roll_up_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Return exact items sold and approximate distinct buyers per channel by week, month and year."""
    return (
        sketches.select("*", explode_periods("sale_date", "week", "month", "year"))
        .groupBy("period_kind", "period_start", "sales_channel_id")
        .agg(
            F.sum("items_sold").alias("items_sold"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def rfm_quantiles(
    rfm: DataFrame, percentiles: Sequence[int] = (20, 40, 60, 80), accuracy: int = 1000
) -> DataFrame:
    """Approximate each RFM measure's percentiles per snapshot, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_cnt"),
            percentile_approx(measure, fractions, accuracy)
            .cast(f"array<{AMOUNT}>")
            .alias("cuts"),
        )
        for measure in RFM_MEASURES
    ]
    return (
        rfm.dropna(subset="customer_id")
        .groupBy("snapshot_month")
        .agg(array(summaries).alias("summaries"))
        .select("snapshot_month", inline("summaries"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "cuts")).alias(
                "pct", "cut_value"
            ),
        )
        .select("snapshot_month", "measure", "pct", "value_cnt", "cut_value")
    )
