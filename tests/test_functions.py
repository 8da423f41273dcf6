"""Edge-case tests for column expressions and small helper functions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from tillhouse.functions.attributes import (
    DEFAULT_RFM_RULES,
    age_band,
    article_attributes,
    customer_attributes,
)
from tillhouse.functions.dates import calendar_attributes, parse_months
from tillhouse.functions.money import divide_money
from tillhouse.functions.parsing import is_invalid, parse_lenient, parse_strict
from tillhouse.model import PRICE
from tillhouse.session import create_local_dataframe


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression on a ``value`` column and maps each input to its result."""

    def evaluate(expression, values, data_type="string") -> dict:
        df = create_local_dataframe(
            spark, [[value] for value in values], f"value {data_type}"
        )
        return dict(df.select("value", expression).collect())

    return evaluate


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "date",
            {
                " 2020-02-29 ": date(2020, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
        ),
        ("int", {"+7": 7, " -0 ": 0, "0" * 30 + "12": 12, "-2147483648": -(2**31)}),
        ("bigint", {"0108775015": 108775015, "9223372036854775807": 2**63 - 1}),
        ("string", {" a ": " a ", "NULL": "NULL", " ": " "}),
        (
            PRICE,
            {
                ".5": 0.5,
                "5.": 5,
                " +1E2 ": 100,
                "5e-04": Decimal("0.0005"),
                "0e99": 0,
                "1e-9999999999": 0,
            },
        ),
        (
            PRICE,
            {
                "0.00005": Decimal("0.0001"),
                "-0.00005": Decimal("-0.0001"),
                "0.00004" + "9" * 60: 0,
            },
        ),
        (
            PRICE,
            {
                "99999999.99994": Decimal("99999999.9999"),
                "0" * 50 + "1": 1,
                "1" + "0" * 50 + "e-50": 1,
            },
        ),
    ],
)
def test_strict_parsing_accepts_valid_values(apply, data_type, expected):
    expected = {**expected, "": None, None: None}
    assert apply(parse_strict(col("value"), data_type), expected) == expected
    assert set(apply(is_invalid(col("value"), data_type), expected).values()) == {False}


@pytest.mark.parametrize(
    ("data_type", "texts"),
    [
        (
            "date",
            [
                "2021-02-30",
                "2020-09",
                "2020-9-1",
                "2020-09-01 00:00",
                "2020-09-01T",
                "0000-01-01",
                "20200901",
            ],
        ),
        ("int", ["2147483648", "1.0", "1e2", "1 2", "+", "web"]),
        ("bigint", ["9223372036854775808", "612.0", "0x10"]),
        (
            PRICE,
            [
                "100000000",
                "99999999.99995",
                "1e8",
                "1e9999999999",
                "12,49",
                ".",
                "e5",
                "NaN",
                "Infinity",
                "1d",
            ],
        ),
    ],
)
def test_strict_parsing_rejects_invalid_values(apply, data_type, texts):
    texts = [*texts, " ", "\t1", "1\n", "１"]
    assert apply(is_invalid(col("value"), data_type), texts) == dict.fromkeys(
        texts, True
    )


def test_lenient_parsing_accepts_float_formatted_integers_and_nulls_invalid_values(
    apply,
):
    expected = {"1.0": 1, " 1 ": 1, "\t042.00\r\n": 42, "-3\n": -3, "+0.0": 0}
    expected |= dict.fromkeys(
        [
            "1.5",
            "34.",
            ".0",
            "1e0",
            "n/a",
            "１",
            "1 .0",
            "1.0.0",
            "2147483648",
            "",
            None,
        ]
    )
    assert apply(parse_lenient(col("value"), "int"), expected) == expected


def test_age_bands_include_both_bounds(apply):
    expected = {None: "unknown", -1: "under_18", 17: "under_18", 65: "65_plus"}
    for low, high in [(18, 24), (25, 34), (35, 44), (45, 54), (55, 64)]:
        expected |= dict.fromkeys([low, high], f"{low}_{high}")
    assert apply(age_band(col("value")), expected, "int") == expected


def test_customer_flags_are_never_null(spark):
    customers_df = create_local_dataframe(
        spark, [(1, 1, 0), (0, 2, 0), (None, None, 0)], "fn int, active int, age int"
    )
    flags_df = customers_df.withColumns(customer_attributes()).select(
        "is_fn_flag_present", "is_active_customer"
    )
    assert flags_df.collect() == [(True, True), (True, False), (False, False)]


def test_audience_flags_match_whole_words(spark):
    expected = {
        ("Ladieswear", None): (True, False, False),
        ("Menswear", "Women"): (False, False, False),
        (None, "MEN's"): (False, True, False),
        ("Ladies/Men", "Baby2"): (True, True, True),
        ("ki", "ds"): (False, False, False),
        ("Skids", "Childrens"): (False, False, False),
        (None, None): (False, False, False),
    }
    articles_df = create_local_dataframe(
        spark, expected, "index_name string, garment_group_name string"
    )
    assert {
        row[:2]: row[2:5]
        for row in articles_df.withColumns(article_attributes()).collect()
    } == expected


def test_rfm_segment_uses_first_matching_rule(spark):
    expected = {
        (30, 5, 200): "Champions",
        (31, 5, 200): "Loyal",
        (30, 4, 200): "Loyal",
        (30, 5, Decimal("199.9999")): "Loyal",
        (30, 5, None): "Loyal",
        (60, 3, 1): "Loyal",
        (0, 2, 999): "Lost",
        (61, 9, 1): "At Risk",
        (180, 1, 1): "At Risk",
        (181, 9, 999): "Lost",
    }
    profiles_df = create_local_dataframe(
        spark, expected, f"recency int, frequency int, spend {PRICE}"
    )
    segments_df = profiles_df.withColumn(
        "segment", DEFAULT_RFM_RULES.segment(*map(col, profiles_df.columns))
    )
    assert {row[:3]: row.segment for row in segments_df.collect()} == expected


def test_divide_money_rounds_once_half_away_from_zero(spark):
    min_unit = Decimal("0.0001")
    expected = {
        (1, 20_001): 0,
        (min_unit, 2): min_unit,
        (-min_unit, 2): -min_unit,
        (1, 0): None,
        (None, 3): None,
    }
    df = create_local_dataframe(spark, expected, f"amount {PRICE}, n bigint")
    assert {
        row[:2]: row[2]
        for row in df.select("*", divide_money(df.amount, df.n)).collect()
    } == expected


def test_calendar_attributes_use_calendar_year_with_iso_week(apply):
    expected = {
        date(2021, 1, 3): (2021, 1, 3, 7, 53),
        date(2019, 12, 30): (2019, 12, 30, 1, 1),
    }
    assert (
        apply(struct(*calendar_attributes(col("value")).values()), expected, "date")
        == expected
    )


def test_parse_months_trims_sorts_and_deduplicates():
    assert parse_months("2020-09-01, 2020-08-01,2020-09-01") == [
        date(2020, 8, 1),
        date(2020, 9, 1),
    ]
    assert parse_months(None) == parse_months("") == parse_months(" , ") == []


@pytest.mark.parametrize(
    "text", ["2020-09", "20200901", "2020-13-01", "2020-08-01;2020-09-01"]
)
def test_parse_months_rejects_malformed_month(text):
    with pytest.raises(ValueError, match=text):
        parse_months(f"2020-01-01,{text}")
