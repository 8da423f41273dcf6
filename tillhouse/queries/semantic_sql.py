"""DuckDB SQL equivalents of the queries in ``semantic``."""

from tillhouse.model import TableSpec
from tillhouse.queries.marts_sql import (
    DAILY_CHANNEL,
    MART_STATEMENTS,
    MONTHLY_CATEGORY,
    REPEAT_CATEGORY,
    RFM_MONTHLY,
    SEGMENT_MONTHLY,
)

COLUMN_CATALOG = """
SELECT model_name, column_no::INT AS column_no, table_reference, c.column_name, c.data_type, c.description,
    list_contains(grain, c.column_name) IS true AS in_grain,
    (SELECT count(*) FROM bi_questions
     WHERE target_mart = table_reference AND list_contains(expected_columns, c.column_name)) AS question_cnt
FROM (SELECT *, unnest(model_columns) AS c, generate_subscripts(model_columns, 1) AS column_no FROM semantic_models)
"""

REQUEST_VALIDATION_RESULTS = """
WITH models AS (
    SELECT model_name, table_reference, list_transform(model_columns, lambda c: c.column_name) AS names,
        list_transform(model_columns, lambda c: c.data_type) AS kinds
    FROM semantic_models
)
SELECT question_id, model_name,
    CASE WHEN model_name IS NOT NULL
        THEN coalesce(len(list_filter(expected_columns, lambda c: list_contains(names, c) IS NOT true)), 0)
    END::INT AS unknown_cnt,
    CASE WHEN model_name IS NULL THEN 'unknown_mart'
         WHEN coalesce(len(expected_columns), 0) = 0 THEN 'no_columns'
         WHEN unknown_cnt > 0 THEN 'unknown_column'
         WHEN date_from > date_to THEN 'bad_filter'
         WHEN (date_from IS NOT NULL OR date_to IS NOT NULL) AND NOT list_contains(kinds, 'date') THEN 'bad_filter'
         WHEN (customer_id IS NULL) = list_contains(names, 'customer_id') THEN 'bad_filter'
         ELSE 'ok' END AS verdict
FROM bi_questions LEFT JOIN models ON target_mart = table_reference
"""


def _build_mart_answers_sql(spec: TableSpec, mart_sql: str) -> str:
    period = f"m.{spec.month_of}" if spec.month_of else "NULL::DATE"
    (group_key,) = set(spec.key) - {spec.month_of}
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN m.{name}"
        for name in spec.measures
        if name != "rfm_segment"
    )
    return f"""
SELECT question_id, {period} AS period, m.{group_key}::VARCHAR AS group_key, measure,
    (CASE measure {numeric_cases} END)::DECIMAL(18, 4) AS number_value,
    if(measure = 'rfm_segment', to_json(m) ->> 'rfm_segment', NULL) AS text_value
FROM asked q JOIN ({mart_sql}) m ON {"m.customer_id = q.customer_id" if group_key == "customer_id" else "true"}
WHERE target_mart = '{spec.name}' AND list_contains({spec.measures}, measure)
    AND ({period} < date_from OR {period} > date_to) IS NOT true
"""


REQUEST_ANSWERS = f"""
WITH asked AS (
    SELECT question_id, target_mart, date_from, date_to, customer_id, unnest(list_distinct(expected_columns)) AS measure
    FROM bi_questions JOIN ({REQUEST_VALIDATION_RESULTS}) USING (question_id) WHERE verdict = 'ok'
)
{" UNION ALL ".join(_build_mart_answers_sql(spec, mart_sql) for spec, mart_sql in MART_STATEMENTS)}
"""


def _build_control_answers_sql(
    mart_sql: str, key_columns: str, first_no: int, questions: list[tuple[str, str]]
) -> str:
    selects = [
        f"SELECT 'q{question_no:03}' AS question_id, {key_columns}, {measures} FROM mart WHERE {condition}"
        for question_no, (measures, condition) in enumerate(questions, start=first_no)
    ]
    schema_select = "SELECT '' AS question_id, * FROM mart WHERE false"
    return f"WITH mart AS ({mart_sql}) {' UNION ALL BY NAME '.join([schema_select, *selects])}"


DAILY_CHANNEL_ANSWERS = _build_control_answers_sql(
    DAILY_CHANNEL,
    "sale_date, sales_channel_id",
    1,
    [
        ("revenue", "sale_date = '2020-01-15'"),
        ("items_sold, buyers_cnt", "sale_date = '2020-01-15'"),
        ("avg_item_price, revenue", "sale_date = '2020-02-01'"),
        ("revenue", "sale_date BETWEEN '2020-01-01' AND '2020-01-07'"),
        ("items_sold", "sale_date = '2019-09-15'"),
        ("buyers_cnt, avg_item_price", "sale_date = '2020-09-01'"),
    ],
)

MONTHLY_CATEGORY_ANSWERS = _build_control_answers_sql(
    MONTHLY_CATEGORY,
    "sale_month, category",
    7,
    [
        ("revenue", "sale_month = '2020-09-01'"),
        ("items_sold, buyers_cnt", "sale_month = '2020-06-01'"),
        ("active_sku_cnt", "sale_month = '2020-03-01'"),
        ("revenue, active_sku_cnt", "sale_month BETWEEN '2020-01-01' AND '2020-03-01'"),
        ("buyers_cnt, revenue", "sale_month = '2019-12-01'"),
        ("items_sold, active_sku_cnt", "sale_month = '2020-11-01'"),
    ],
)

SEGMENT_MONTHLY_ANSWERS = _build_control_answers_sql(
    SEGMENT_MONTHLY,
    "sale_month, customer_segment",
    13,
    [
        ("revenue", "sale_month = '2020-09-01'"),
        ("buyers_cnt, purchase_lines_cnt", "sale_month = '2020-01-01'"),
        ("revenue_per_buyer", "sale_month = '2020-06-01'"),
        ("avg_item_price, revenue", "sale_month = '2019-10-01'"),
        ("revenue, buyers_cnt", "sale_month BETWEEN '2019-12-01' AND '2020-02-01'"),
        ("purchase_lines_cnt, revenue_per_buyer", "sale_month = '2020-03-01'"),
    ],
)

REPEAT_CATEGORY_ANSWERS = _build_control_answers_sql(
    REPEAT_CATEGORY,
    "category",
    19,
    [
        ("repeat_pairs_cnt", "true"),
        ("repeat_customers_cnt, repeat_revenue", "true"),
        ("avg_purchase_cnt", "true"),
        ("repeat_pairs_cnt, avg_purchase_cnt", "true"),
        ("repeat_revenue", "true"),
        ("repeat_customers_cnt, avg_purchase_cnt", "true"),
    ],
)

RFM_ANSWERS = _build_control_answers_sql(
    f"FROM ({RFM_MONTHLY}) WHERE customer_id = repeat('0', 32)",
    "customer_id, snapshot_month",
    25,
    [
        (
            "recency_days, frequency_365d, monetary_365d",
            "snapshot_month = '2020-09-30'",
        ),
        ("rfm_segment", "snapshot_month = '2020-12-31'"),
        ("frequency_365d, monetary_365d", "snapshot_month = '2020-06-30'"),
        ("recency_days, rfm_segment", "snapshot_month = '2020-03-31'"),
        ("recency_days", "snapshot_month = '2019-12-31'"),
        ("frequency_365d, rfm_segment", "snapshot_month = '2020-01-31'"),
    ],
)
