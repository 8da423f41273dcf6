"""Tests for customer history and evaluation reports against hand-computed results. Questions and responses are synthetic."""

from __future__ import annotations

import json
from datetime import date

from tests.support import format_rows, create_df, line, sales, make_audit_values
from tillhouse.model import CUSTOMERS
from tillhouse.plans.customers import (
    cohort_retention,
    repeat_intervals,
    point_in_time_revenue,
    status_history,
)
from tillhouse.plans.segment_moves import projection, transitions
from tillhouse.session import create_local_dataframe
from tillhouse.sources.dataset import QUESTION_COLUMNS, RESPONSE_COLUMNS

SNAPSHOT_DATES = [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 31)]


def create_status_history(spark, *statuses):
    """Create one bronze row per status for customer ``c``, ingested on days 2, 4, 6 and so on."""
    rows = [
        {"club_member_status": status, **make_audit_values(f"b{n}", 2 * n)}
        for n, status in enumerate(statuses, 1)
    ]
    return create_df(
        spark, CUSTOMERS.bronze.columns, [{"customer_id": "c", **row} for row in rows]
    )


def create_rfm_df(spark):
    histories = {"a": ["Loyal", "Loyal", "Lost"], "b": ["Lost", None, "Loyal"]}
    rows = [
        (customer, *snapshot)
        for customer, segments in histories.items()
        for snapshot in zip(SNAPSHOT_DATES, segments)
        if snapshot[1]
    ]
    return create_local_dataframe(
        spark, rows, "customer_id string, snapshot_month date, rfm_segment string"
    )


def create_question_runs(spark, *statements):
    """Create question and response DataFrames with a single question and one run per SQL statement."""
    question = {
        "question_id": "q",
        "target_mart": "mart.a",
        "expected_columns": ["Revenue", "day", "day", None],
    }
    runs = [
        {"run_no": n, "question_id": "q", "body": json.dumps({"sql": sql})}
        for n, sql in enumerate(statements, 1)
    ]
    return create_df(spark, QUESTION_COLUMNS, [question]), create_df(
        spark, RESPONSE_COLUMNS, runs
    )


def test_cohort_retention(spark):
    lines = [
        line("2020-01-05", "a"),
        line("2020-01-09", "b"),
        line("2020-02-01", None),
        line("2020-03-02", "c"),
    ]
    lines += [line("2020-03-01", "a", price=4)] * 2
    assert format_rows(cohort_retention(sales(spark, lines))) == [
        "2020-01-01 0 2 2 1.0 2.0000",
        "2020-01-01 2 2 1 0.5 8.0000",
        "2020-03-01 0 1 1 1.0 1.0000",
    ]


def test_repeat_intervals(spark):
    days_by_customer = {"a": [1, 1, 3, 13], "b": [5, 11], "c": [7, 7]}
    lines = [
        line(date(2020, 1, day), customer)
        for customer, days in days_by_customer.items()
        for day in days
    ]
    categories_df = create_local_dataframe(
        spark, [(1, "Socks")], "article_id bigint, category string"
    )
    assert format_rows(repeat_intervals(sales(spark, lines), categories_df)) == [
        "Socks 2 3 6.0 6 10"
    ]


def test_status_history(spark):
    assert format_rows(
        status_history(create_status_history(spark, "ACTIVE", "ACTIVE", None, "ACTIVE"))
    ) == [
        "c 1 ACTIVE b1 2021-03-02 00:00:00 2021-03-06 00:00:00",
        "c 2 None b3 2021-03-06 00:00:00 2021-03-08 00:00:00",
        "c 3 ACTIVE b4 2021-03-08 00:00:00 None",
    ]


def test_point_in_time_revenue(spark):
    lines = [
        line("2020-01-01", price=10**day, **make_audit_values(day=day))
        for day in range(1, 5)
    ]
    segments_df = create_local_dataframe(
        spark, [("c", "LEFT")], "customer_id string, customer_segment string"
    )
    assert format_rows(
        point_in_time_revenue(
            sales(spark, lines),
            create_status_history(spark, "ACTIVE", "LEFT"),
            segments_df,
        )
    ) == [
        "2020-01-01 ACTIVE LEFT 2 1100.0000",
        "2020-01-01 LEFT LEFT 1 10000.0000",
        "2020-01-01 None LEFT 1 10.0000",
    ]


def test_transitions(spark):
    assert format_rows(transitions(create_rfm_df(spark), SNAPSHOT_DATES)) == [
        "2020-02-29 Lost Gone 1",
        "2020-02-29 Loyal Loyal 1",
        "2020-03-31 Loyal Lost 1",
        "2020-03-31 New Loyal 1",
    ]


def test_projection(spark):
    expected = ["0 Lost 1.0", "0 Loyal 1.0", "1 Gone 1.0", "1 Lost 0.5", "1 Loyal 0.5"]
    expected += ["2 Gone 1.5", "2 Lost 0.25", "2 Loyal 0.25"]
    assert (
        format_rows(
            projection(create_rfm_df(spark), SNAPSHOT_DATES, steps=2).filter(
                "expected_customers > 0"
            )
        )
        == expected
    )
