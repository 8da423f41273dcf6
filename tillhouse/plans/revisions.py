"""Plan incremental refreshes of date-based marts after a silver change: the months to overwrite and their new rows.

Distinct counts cannot be updated incrementally, so each affected month is fully recomputed. Other months are not read.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.attributes import DEFAULT_RFM_RULES, RfmRules
from tillhouse.functions.dates import last_day_of_month
from tillhouse.model import (
    DAILY_CHANNEL,
    MONTHLY_CATEGORY,
    RFM_MONTHLY,
    SEGMENT_MONTHLY,
    TableSpec,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.baskets import baskets_or_sales
from tillhouse.plans.marts import (
    daily_channel,
    monthly_category,
    rfm_monthly,
    rfm_snapshot_dates,
    segment_monthly,
)
from tillhouse.plans.silver import sale_months, sales_in_months
from tillhouse.plans.star import StarSchema


@dataclass(frozen=True)
class MartRefresh:
    """The ``months`` of a mart to overwrite and their replacement ``rows``."""

    spec: TableSpec
    months: Collection[date]
    rows: DataFrame


def plan_channel_refresh(
    star: StarSchema, changed_months: Collection[date]
) -> MartRefresh:
    """Plan the daily channel mart refresh for the months whose sales changed."""
    return MartRefresh(
        DAILY_CHANNEL,
        changed_months,
        daily_channel(sales_in_months(baskets_or_sales(star), changed_months)),
    )


def plan_category_refresh(
    star: StarSchema,
    changed_months: Collection[date],
    changed_articles: DataFrame | None = None,
) -> MartRefresh:
    """Plan the category mart refresh for changed sales and articles. Category changes apply retroactively."""
    months = reached_months(star, changed_months, changed_articles, "article_id")
    sales = sales_in_months(star.sales, months)
    baskets = sales_in_months(baskets_or_sales(star), months)
    return MartRefresh(
        MONTHLY_CATEGORY, months, monthly_category(sales, star.categories, baskets)
    )


def plan_segment_refresh(
    star: StarSchema,
    changed_months: Collection[date],
    changed_customers: DataFrame | None = None,
) -> MartRefresh:
    """Plan the segment mart refresh for changed sales and customers. Club status changes apply retroactively."""
    months = reached_months(star, changed_months, changed_customers, "customer_id")
    return MartRefresh(
        SEGMENT_MONTHLY,
        months,
        segment_monthly(sales_in_months(baskets_or_sales(star), months), star.segments),
    )


def plan_rfm_refresh(
    star: StarSchema,
    changed_months: Collection[date],
    rules: RfmRules = DEFAULT_RFM_RULES,
) -> MartRefresh:
    """Plan the refresh of RFM snapshots whose window overlaps a changed month. Snapshots of emptied months are deleted."""
    month_ends = [last_day_of_month(month) for month in changed_months]
    affected_snapshots = [
        snapshot
        for snapshot in rfm_snapshot_dates(star.sales)
        if any(
            0 <= (snapshot - month_end).days < rules.window_days
            for month_end in month_ends
        )
    ]
    months = {
        *changed_months,
        *(snapshot.replace(day=1) for snapshot in affected_snapshots),
    }
    return MartRefresh(
        RFM_MONTHLY,
        months,
        rfm_monthly(baskets_or_sales(star), affected_snapshots, rules),
    )


def rfm_source_months(
    star: StarSchema,
    changed_months: Collection[date],
    rules: RfmRules = DEFAULT_RFM_RULES,
) -> set[date]:
    """Return the months whose sales may contribute to a snapshot recomputed by ``plan_rfm_refresh``."""
    return {
        month
        for month in sale_months(star.sales)
        if any(
            abs((last_day_of_month(month) - last_day_of_month(changed)).days)
            < rules.window_days
            for changed in changed_months
        )
    }


def reached_months(
    star: StarSchema,
    changed_months: Collection[date],
    changed_keys: DataFrame | None,
    key: str,
) -> set[date]:
    """Return the affected months: ``changed_months`` plus every month with a sale for a changed article or customer."""
    if changed_keys is None:
        return set(changed_months)
    return {
        *changed_months,
        *sale_months(
            join_dimension(
                star.sales, changed_keys.select(key).distinct(), key, "left_semi"
            )
        ),
    }
