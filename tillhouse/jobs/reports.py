"""Ad hoc mart queries and the registry of named reports. All of them are read-only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.learning.clusters import customer_clusters
from tillhouse.learning.lapse import lapse_forecast
from tillhouse.learning.recommendations import current_recommendations
from tillhouse.model import (
    CUSTOMERS,
    DAILY_CHANNEL,
    MONTHLY_CATEGORY,
    REPEAT_CATEGORY,
    RFM_MONTHLY,
    SEGMENT_MONTHLY,
    TableSpec,
)
from tillhouse.plans import customers, estimates, reports, segment_moves
from tillhouse.plans.marts import rfm_snapshot_dates
from tillhouse.plans.questions import Question, answer_questions
from tillhouse.plans.star import StoredStarSchema
from tillhouse.sources.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def query_mart(
    warehouse: Warehouse, spec: TableSpec, questions: Sequence[Question]
) -> DataFrame:
    """Answer the questions from a stored mart, reading only the month partitions they cover."""
    table, months = warehouse.table(spec), None
    if spec.month_of:
        months = [
            month
            for month in table.months()
            if any(question.reaches(month) for question in questions)
        ]
    return answer_questions(table.read(months=months), spec, questions)


def _make_mart_report(
    spec: TableSpec, transform: Callable[[DataFrame], DataFrame]
) -> Report:
    return lambda warehouse: transform(warehouse.table(spec).read())


def _make_star_report(transform: Callable[..., DataFrame], *table_names: str) -> Report:
    return lambda warehouse: transform(
        *(getattr(StoredStarSchema(warehouse), name) for name in table_names)
    )


def _make_snapshot_report(transform: Callable[..., DataFrame]) -> Report:
    return lambda warehouse: transform(
        warehouse.table(RFM_MONTHLY).read(),
        rfm_snapshot_dates(StoredStarSchema(warehouse).sales),
    )


def _point_in_time_revenue(warehouse: Warehouse) -> DataFrame:
    star = StoredStarSchema(warehouse)
    return customers.point_in_time_revenue(
        star.sales, warehouse.bronze(CUSTOMERS), star.segments
    )


REPORTS: dict[str, Report] = {
    "recent-channel-revenue": _make_mart_report(
        DAILY_CHANNEL, reports.recent_channel_revenue
    ),
    "last-month-channel-buyers": _make_star_report(
        reports.last_month_channel_buyers, "sales"
    ),
    "channel-price-trend": _make_mart_report(
        DAILY_CHANNEL, reports.channel_price_trend
    ),
    "top-september-categories": _make_mart_report(
        MONTHLY_CATEGORY, partial(reports.top_categories, month_of_year=9)
    ),
    "category-growth": _make_mart_report(MONTHLY_CATEGORY, reports.category_growth),
    "category-assortment": _make_star_report(
        reports.category_assortment, "sales", "categories"
    ),
    "repeat-ranks": _make_mart_report(REPEAT_CATEGORY, reports.repeat_ranks),
    "repeat-intervals": _make_star_report(
        customers.repeat_intervals, "sales", "categories"
    ),
    "segment-ranks": _make_mart_report(SEGMENT_MONTHLY, reports.segment_ranks),
    "last-month-segment-buyers": _make_mart_report(
        SEGMENT_MONTHLY, reports.last_month_segment_buyers
    ),
    "segment-spend-trend": _make_mart_report(
        SEGMENT_MONTHLY, reports.segment_spend_trend
    ),
    "segment-revenue-as-known": _point_in_time_revenue,
    "status-history": lambda warehouse: customers.status_history(
        warehouse.bronze(CUSTOMERS)
    ),
    "cohort-retention": _make_star_report(customers.cohort_retention, "sales"),
    "rfm-segment-trend": _make_mart_report(RFM_MONTHLY, reports.rfm_segment_trend),
    "rfm-revenue-share": _make_mart_report(RFM_MONTHLY, reports.rfm_revenue_share),
    "rfm-quantiles": _make_mart_report(RFM_MONTHLY, estimates.rfm_quantiles),
    "rfm-transitions": _make_snapshot_report(segment_moves.transitions),
    "rfm-projection": _make_snapshot_report(segment_moves.projection),
    "customer-clusters": _make_star_report(customer_clusters, "sales"),
    "lapse-forecast": _make_star_report(lapse_forecast, "sales"),
    "recommendations": _make_star_report(current_recommendations, "sales"),
}
