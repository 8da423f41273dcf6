"""Test the generic operators against plain Python reference results on data with nulls, ties and key skew."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest

from tests.support import format_rows, assert_same_rows, settings
from tillhouse.functions.dates import last_day_of_month
from tillhouse.operators.keyed import (
    diff_by_key,
    keep_latest,
    latest_per_key,
    upsert_by_key,
)
from tillhouse.operators.ordered import with_previous_value
from tillhouse.operators.sizing import (
    MIN_TASK_BYTES,
    ensure_parallelism,
    target_task_bytes,
    estimate_task_count,
)
from tillhouse.operators.trailing import trailing_totals
from tillhouse.plans.duplicates import repeated_keys
from tillhouse.session import create_local_dataframe

SKEWED_KEYS = ["hot"] * 6 + [None, "a", "b", "c"]


def test_latest_per_key_breaks_ties_on_remaining_columns(spark):
    rng = Random(0)
    rows = [(rng.randrange(30), *rng.choices([None, 1, 2], k=3)) for _ in range(200)]

    def sort_key(row):
        return [-1 if value is None else value for value in (row[3], row[1], row[2])]

    def deduplicate(records):
        return latest_per_key(
            create_local_dataframe(spark, records, "k int, a int, b int, version int"),
            ["k"],
            ["version"],
        )

    expected = {row[0]: row for row in sorted(rows, key=sort_key)}.values()
    assert_same_rows(deduplicate(rows).collect(), expected)
    assert_same_rows(
        keep_latest(
            deduplicate(rows[:20]), deduplicate(rows[20:]), ["k"], ["version"]
        ).collect(),
        expected,
    )


def test_upsert_and_diff_match_null_keys(spark):
    existing_df = create_local_dataframe(
        spark,
        [(None, 1), ("gone", 1), ("same", None), ("emptied", 1)],
        "k string, v int",
    )
    updates_df = create_local_dataframe(
        spark,
        [(None, 2), ("new", None), ("same", None), ("emptied", None)],
        "k string, v int",
    )
    assert format_rows(upsert_by_key(existing_df, updates_df, ["k"])) == sorted(
        [*format_rows(updates_df), "gone 1"]
    )
    assert format_rows(
        diff_by_key(existing_df, updates_df, ["k"]),
        "k",
        "old.v",
        "new.v",
        "change_type",
    ) == [
        "None 1 2 update",
        "emptied 1 None update",
        "gone 1 None delete",
        "new None None insert",
    ]
    assert format_rows(repeated_keys(existing_df.union(updates_df), ["k"])) == [
        "None 2",
        "emptied 2",
        "same 2",
    ]


@pytest.mark.parametrize("group_size", [500, 10**9], ids=["one window", "ranges"])
@pytest.mark.parametrize("share_with_value", [0.02, 1])
def test_with_previous_value_returns_last_preceding_non_null(
    spark, group_size, share_with_value
):
    rng = Random(0)
    rows = [
        (
            rng.choice(SKEWED_KEYS),
            position,
            position if rng.random() < share_with_value else None,
        )
        for position in range(500)
    ]
    expected, last_value_by_key = [], {}
    for key, position, value in rows:
        expected.append((key, position, value, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_previous_value(
            create_local_dataframe(spark, rows, "k string, at int, v int"),
            ["k"],
            ["at"],
            "v",
            "p",
            group_size,
        )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("window_days", [1, 10, 31, 365, 366])
def test_trailing_totals_match_brute_force(spark, window_days):
    rng = Random(0)
    days = [date(2019, 2, 20) + timedelta(offset) for offset in range(420)]
    events = [
        (rng.choice(SKEWED_KEYS), day, rng.choice([None, -1, 5])) for day in days * 2
    ]
    snapshots = {last_day_of_month(day) for day in days} - {date(2019, 7, 31)}
    expected = []
    for key in set(SKEWED_KEYS):
        for month_end in snapshots:
            if window_events := [
                event
                for event in events
                if event[0] == key and 0 <= (month_end - event[1]).days < window_days
            ]:
                amounts = [amount for *_, amount in window_events if amount is not None]
                expected.append(
                    (
                        key,
                        month_end,
                        max(e[1] for e in window_events),
                        len(window_events),
                        sum(amounts) if amounts else None,
                    )
                )
    events_df = create_local_dataframe(
        spark, events, "k string, day date, price decimal(12,4)"
    )
    assert_same_rows(
        trailing_totals(
            events_df, "k", "day", "price", snapshots, window_days
        ).collect(),
        expected,
    )


def test_task_count_scales_with_input_size(spark):
    def create_sized_df(size_bytes):
        return spark.range(0, size_bytes // 8, numPartitions=1)

    sizes = [
        8,
        3 * MIN_TASK_BYTES,
        12 * MIN_TASK_BYTES,
        1000 * target_task_bytes(spark),
    ]
    assert [estimate_task_count(create_sized_df(size)) for size in sizes] == [
        1,
        3,
        8,
        1000,
    ]
    assert [
        ensure_parallelism(create_sized_df(size)).rdd.getNumPartitions()
        for size in sizes
    ] == [1, 3, 8, 1]
