"""Structured questions against a single mart, and the thirty control questions that every release must answer."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from tillhouse.errors import InvalidQuestionError
from tillhouse.functions.dates import (
    date_value,
    last_day_of_month,
    parse_day,
    in_date_ranges,
)
from tillhouse.model import (
    DAILY_CHANNEL,
    MONTHLY_CATEGORY,
    REPEAT_CATEGORY,
    RFM_MONTHLY,
    SEGMENT_MONTHLY,
    TableSpec,
)

# Placeholder customer ID for sales without a known buyer.
WALK_IN_CUSTOMER_ID = "0" * 32


@dataclass(frozen=True)
class Question:
    """A request for ``measures`` on one ``day`` or from ``day`` to ``through``, optionally for a single customer.

    Dates use the ``yyyy-MM-dd`` format. If ``day`` is omitted, the range starts at the mart's earliest date.
    """

    question_id: str
    measures: Sequence[str]
    day: str | None = None
    through: str | None = None
    customer_id: str | None = None

    @property
    def span(self) -> tuple[date, date]:
        """The inclusive start and end dates of the question's date range."""
        end = self.through or self.day
        return parse_day(self.day) if self.day else date.min, (
            parse_day(end) if end else date.max
        )

    def reaches(self, month: date) -> bool:
        """Return whether the date range overlaps ``month``, given as its first day."""
        start, end = self.span
        return start.replace(day=1) <= month <= end

    def condition(self, spec: TableSpec) -> Column:
        """Build the filter predicate for a mart. Raises ``InvalidQuestionError`` if the mart lacks a required column."""
        has_date_filter = self.day or self.through
        if unknown_measures := [
            name for name in self.measures if name not in spec.measures
        ]:
            raise InvalidQuestionError(
                f"{self.question_id}: {spec.name} has no measure {', '.join(unknown_measures)}"
            )
        if (has_date_filter and not spec.month_of) or (
            self.customer_id is not None and "customer_id" not in spec.key
        ):
            raise InvalidQuestionError(
                f"{self.question_id}: {spec.name} lacks a column that the question filters by"
            )
        condition = lit(True)
        if has_date_filter:
            condition &= col(spec.month_of).between(*map(date_value, self.span))
        if self.customer_id is not None:
            condition &= col("customer_id") == self.customer_id
        return condition


def filter_sales_for_questions(
    sales: DataFrame, questions: Sequence[Question]
) -> DataFrame:
    """Filter sales to the full months that the questions overlap, which is all a monthly mart needs to answer them."""
    date_ranges = sorted(
        {
            (start.replace(day=1), last_day_of_month(end))
            for start, end in (question.span for question in questions)
        }
    )
    return sales.filter(in_date_ranges("sale_date", date_ranges))


def answer_questions(
    mart: DataFrame, spec: TableSpec, questions: Sequence[Question]
) -> DataFrame:
    """Return one row per question and matching mart row, in a single pass. Unrequested measures are null."""
    conditions = {
        question.question_id: question.condition(spec) for question in questions
    }
    matching_ids = array_compact(
        array(
            [
                when(condition, question_id)
                for question_id, condition in conditions.items()
            ]
        )
    )

    def null_unless_requested(measure: str) -> Column:
        requesting_ids = [
            question.question_id
            for question in questions
            if measure in question.measures
        ]
        return when(col("question_id").isin(requesting_ids), col(measure)).alias(
            measure
        )

    return (
        mart.filter(reduce(operator.or_, conditions.values()))
        .withColumn("question_id", explode(matching_ids))
        .select("question_id", *spec.key, *map(null_unless_requested, spec.measures))
    )


# Control questions by mart name. Each has an ID, the requested measures and optional filters.
CONTROL_QUESTIONS = {
    DAILY_CHANNEL.name: (
        Question("q001", ["revenue"], "2020-01-15"),
        Question("q002", ["items_sold", "buyers_cnt"], "2020-01-15"),
        Question("q003", ["avg_item_price", "revenue"], "2020-02-01"),
        Question("q004", ["revenue"], "2020-01-01", through="2020-01-07"),
        Question("q005", ["items_sold"], "2019-09-15"),
        Question("q006", ["buyers_cnt", "avg_item_price"], "2020-09-01"),
    ),
    MONTHLY_CATEGORY.name: (
        Question("q007", ["revenue"], "2020-09-01"),
        Question("q008", ["items_sold", "buyers_cnt"], "2020-06-01"),
        Question("q009", ["active_sku_cnt"], "2020-03-01"),
        Question(
            "q010", ["revenue", "active_sku_cnt"], "2020-01-01", through="2020-03-01"
        ),
        Question("q011", ["buyers_cnt", "revenue"], "2019-12-01"),
        Question("q012", ["items_sold", "active_sku_cnt"], "2020-11-01"),
    ),
    SEGMENT_MONTHLY.name: (
        Question("q013", ["revenue"], "2020-09-01"),
        Question("q014", ["buyers_cnt", "purchase_lines_cnt"], "2020-01-01"),
        Question("q015", ["revenue_per_buyer"], "2020-06-01"),
        Question("q016", ["avg_item_price", "revenue"], "2019-10-01"),
        Question("q017", ["revenue", "buyers_cnt"], "2019-12-01", through="2020-02-01"),
        Question("q018", ["purchase_lines_cnt", "revenue_per_buyer"], "2020-03-01"),
    ),
    REPEAT_CATEGORY.name: (
        Question("q019", ["repeat_pairs_cnt"]),
        Question("q020", ["repeat_customers_cnt", "repeat_revenue"]),
        Question("q021", ["avg_purchase_cnt"]),
        Question("q022", ["repeat_pairs_cnt", "avg_purchase_cnt"]),
        Question("q023", ["repeat_revenue"]),
        Question("q024", ["repeat_customers_cnt", "avg_purchase_cnt"]),
    ),
    RFM_MONTHLY.name: (
        Question(
            "q025",
            ["recency_days", "frequency_365d", "monetary_365d"],
            "2020-09-30",
            customer_id=WALK_IN_CUSTOMER_ID,
        ),
        Question(
            "q026", ["rfm_segment"], "2020-12-31", customer_id=WALK_IN_CUSTOMER_ID
        ),
        Question(
            "q027",
            ["frequency_365d", "monetary_365d"],
            "2020-06-30",
            customer_id=WALK_IN_CUSTOMER_ID,
        ),
        Question(
            "q028",
            ["recency_days", "rfm_segment"],
            "2020-03-31",
            customer_id=WALK_IN_CUSTOMER_ID,
        ),
        Question(
            "q029", ["recency_days"], "2019-12-31", customer_id=WALK_IN_CUSTOMER_ID
        ),
        Question(
            "q030",
            ["frequency_365d", "rfm_segment"],
            "2020-01-31",
            customer_id=WALK_IN_CUSTOMER_ID,
        ),
    ),
}
