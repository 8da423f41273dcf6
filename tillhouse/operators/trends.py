"""Rankings, shares and period-over-period comparisons on aggregated data, such as marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    desc_nulls_last,
    lag,
    rank,
    row_number,
    when,
)

from tillhouse.functions.money import safe_ratio


def rank_by(measure: str, per: Sequence[str] = ()) -> Column:
    """Rank rows within each group by ``measure`` descending, nulls last. Ties share a rank and leave gaps."""
    return rank().over(Window.partitionBy(*per).orderBy(desc_nulls_last(measure)))


def top_k_per_group(
    df: DataFrame, measure: str, k: int, per: Sequence[str], ties: str
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure``, numbered in ``place``. Break ties by ``ties`` ascending."""
    rank_window = Window.partitionBy(*per).orderBy(
        desc_nulls_last(measure), asc_nulls_last(ties)
    )
    return df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )


def share_of_total(measure: str, per: Sequence[str]) -> Column:
    """Return ``measure`` as a fraction of its group total, or null if the total is zero."""
    return safe_ratio(col(measure), F.sum(measure).over(Window.partitionBy(*per)))


def previous_period_value(
    value: str, period: str, series_keys: Sequence[str]
) -> Column:
    """Return the value from the previous available period in the series, regardless of gaps."""
    return lag(value).over(Window.partitionBy(*series_keys).orderBy(period))


def previous_month_value(value: str, month: str, series_keys: Sequence[str]) -> Column:
    """Return the value from the previous calendar month, or null if that month is missing."""
    is_adjacent = previous_period_value(month, month, series_keys) == add_months(
        month, -1
    )
    return when(is_adjacent, previous_period_value(value, month, series_keys))
