"""Answer a batch of structured requests from the stored marts in a single job.

Values are returned at the mart's grain: distinct counts, averages and overlapping windows are non-additive and must
never be summed across rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    when,
)

from tillhouse.functions.dates import date_array, month_start
from tillhouse.model import AMOUNT
from tillhouse.operators.bloom import maybe_among
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.semantic import FILTERS, with_verdicts
from tillhouse.sources.tables import Table

# Sentinel month used as the join key between requests and marts that have no date column.
_UNDATED_PERIOD = date.max


def answer_requests(
    requests: DataFrame, models: DataFrame, marts: Sequence[Table]
) -> DataFrame:
    """Return one row per valid request, matching mart row and requested measure."""
    valid_requests = (
        with_verdicts(requests, models)
        .filter(col("verdict") == "ok")
        .select(
            "question_id",
            "target_mart",
            array_distinct("expected_columns").alias("asked"),
            *FILTERS,
        )
    )
    return (
        match_mart_rows(valid_requests, marts)
        .select("question_id", "period", "group_key", "asked", inline("measures"))
        .filter(array_contains("asked", col("measure")))
        .drop("asked")
    )


def match_mart_rows(requests: DataFrame, marts: Sequence[Table]) -> DataFrame:
    """Join each request to the mart rows that match its filters, adding ``period``, ``group_key`` and ``measures``.

    Two equi-joins cover all requests: on customer for those with a customer filter, and on month for the rest.
    Filters on columns that the mart does not have are ignored.
    """
    requests = requests.filter(
        col("target_mart").isin([mart.spec.name for mart in marts])
    )
    customer_mart_names = [
        mart.spec.name for mart in marts if "customer_id" in mart.spec.key
    ]
    has_customer_filter = (
        col("target_mart").isin(customer_mart_names) & col("customer_id").isNotNull()
    )
    requested_marts = set(
        map(
            tuple,
            requests.select("target_mart", has_customer_filter).distinct().collect(),
        )
    )

    def read_requested_marts(by_customer: bool) -> DataFrame:
        mart_dfs = [
            _to_common_schema(mart)
            for mart in marts
            if (mart.spec.name, by_customer) in requested_marts
        ]
        return (
            union_by_name(mart_dfs)
            if mart_dfs
            else _to_common_schema(marts[0]).filter(lit(False))
        )

    customer_rows = read_requested_marts(True).withColumn(
        "customer_id", col("group_key")
    )
    candidate_rows = maybe_among(
        customer_rows, requests.filter(has_customer_filter), ["customer_id"]
    )
    customer_matches = requests.filter(has_customer_filter).join(
        candidate_rows, ["target_mart", "customer_id"]
    )

    dated_marts = [mart for mart in marts if mart.spec.month_of]
    stored_months = date_array(
        sorted({month for mart in dated_marts for month in mart.months()})
    )
    months_in_range = F.filter(
        stored_months,
        lambda month: _in_date_range(month, month_start("date_from"), col("date_to")),
    )
    join_months = when(
        col("target_mart").isin([mart.spec.name for mart in dated_marts]),
        months_in_range,
    )
    month_matches = join_dimension(
        requests.filter(~has_customer_filter).withColumn(
            "_month", explode(join_months.otherwise(date_array([_UNDATED_PERIOD])))
        ),
        read_requested_marts(False).withColumn(
            "_month", coalesce(month_start("period"), lit(_UNDATED_PERIOD))
        ),
        ["target_mart", "_month"],
    )
    in_period = _in_date_range(col("period"), col("date_from"), col("date_to"))
    return customer_matches.unionByName(month_matches.drop("_month")).filter(in_period)


def _in_date_range(day: Column, start: Column, end: Column) -> Column:
    """Return whether ``day`` is in the inclusive range. A null bound is open-ended, and a null ``day`` always matches."""
    return coalesce(day.between(start, end), lit(True))


def _to_common_schema(mart: Table) -> DataFrame:
    """Read a mart into the schema shared by all marts, with its measures packed into an array of structs."""
    spec = mart.spec
    group_key = next(key for key in spec.key if key != spec.month_of)

    def build_measure_sql(name: str) -> str:
        number, text = (
            ("null", f"`{name}`")
            if spec.columns[name] == "string"
            else (f"`{name}`", "null")
        )
        return f"struct('{name}' AS measure, cast({number} AS {AMOUNT}) AS number_value, string({text}) AS text_value)"

    return mart.read().select(
        lit(spec.name).alias("target_mart"),
        (col(spec.month_of) if spec.month_of else lit(None).cast("date")).alias(
            "period"
        ),
        col(group_key).cast("string").alias("group_key"),
        array([expr(build_measure_sql(name)) for name in spec.measures]).alias(
            "measures"
        ),
    )
