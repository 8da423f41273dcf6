"""DuckDB reference SQL for the queries in ``quality``."""

from tillhouse.model import ARTICLES, CUSTOMERS, SOURCES
from tillhouse.queries.marts_sql import (
    DAILY_CHANNEL,
    MART_STATEMENTS,
    MONTHLY_CATEGORY,
    SALE_MONTH,
    SEGMENT_MONTHLY,
)
from tillhouse.queries.silver_sql import CALENDAR, SALES

BATCH_COMPLETENESS = f"""
SELECT batch_id, count(*) FILTER (source = 'articles') AS article_rows,
    count(*) FILTER (source = 'customers') AS customer_rows,
    count(*) FILTER (source = 'transactions') AS transaction_rows,
    list_where(['articles', 'customers', 'transactions'], [article_rows = 0, customer_rows = 0, transaction_rows = 0])
        AS missing_sources,
    count(DISTINCT source) = 3 AS is_complete
FROM ({" UNION ALL ".join(f"SELECT batch_id, '{s.name}' AS source FROM bronze_{s.name}" for s in SOURCES)})
GROUP BY batch_id
"""

DUPLICATE_SALES = f"""
SELECT sale_date, customer_id, article_id, sales_channel_id, count(*) AS row_cnt,
    count(DISTINCT batch_id) AS batch_cnt, count(DISTINCT price) AS price_cnt
FROM ({SALES}) GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_DIMENSION_KEYS = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS source, batch_id, {source.key}::VARCHAR AS key_value, count(*) AS row_cnt,
        count(DISTINCT ({", ".join(source.columns)})) AS variant_cnt, variant_cnt > 1 AS is_conflict
    FROM bronze_{source.name} WHERE {source.key} IS NOT NULL GROUP BY batch_id, {source.key} HAVING count(*) > 1"""
    for source in (ARTICLES, CUSTOMERS)
)

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT 'bronze_{source.name}' AS table_name, batch_id, '{column}' AS column_name, count(*) AS row_cnt,
        count(*) FILTER ({column} IS NULL) AS null_cnt,
        null_cnt > 0 AND '{column}' IN ('t_dat', 'customer_id', 'article_id', 'sales_channel_id') AS is_violation
    FROM bronze_{source.name} GROUP BY batch_id"""
    for source in SOURCES
    for column in source.columns
)

_DIMENSION_KEY_QUERIES = {
    "customer_id": "SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL",
    "article_id": "SELECT article_id FROM bronze_articles WHERE article_id IS NOT NULL",
    "sale_date": f"SELECT date_day FROM ({CALENDAR})",
}

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT batch_id, '{key}' AS foreign_key, count(*) AS line_cnt, count(*) FILTER ({key} IS NULL) AS null_lines,
        count(*) FILTER (is_orphan) AS orphan_lines, count(DISTINCT {key}) FILTER (is_orphan) AS orphan_keys,
        coalesce(sum(price) FILTER (is_orphan), 0)::DECIMAL(18, 4) AS orphan_revenue
    FROM (SELECT *, {key} IS NOT NULL AND {key} NOT IN ({keys_sql}) AS is_orphan FROM ({SALES})) GROUP BY batch_id"""
    for key, keys_sql in _DIMENSION_KEY_QUERIES.items()
)

DOUBLE_LOADED_BATCHES = f"""
WITH lines AS (
    SELECT batch_id, price,
        json_array(sale_date, customer_id, article_id, price::VARCHAR, sales_channel_id)::VARCHAR AS line,
        count(*) AS copies, sum(count(*)) OVER (PARTITION BY batch_id) AS batch_size
    FROM ({SALES}) GROUP BY 1, 2, 3
)
SELECT a.batch_id AS batch_a, b.batch_id AS batch_b, sum(least(a.copies, b.copies))::BIGINT AS shared_lines,
    coalesce(sum(least(a.copies, b.copies) * a.price), 0)::DECIMAL(18, 4) AS shared_revenue,
    shared_lines / min(least(a.batch_size, b.batch_size)) AS overlap_share
FROM lines a JOIN lines b ON a.line = b.line AND a.batch_id < b.batch_id GROUP BY 1, 2
"""


def _monthly_revenue_sql(mart_sql: str, month_expr: str) -> str:
    return f"(SELECT coalesce(sum(revenue), 0)::DECIMAL(18, 4) FROM ({mart_sql}) m WHERE {month_expr} = fact.sale_month)"


def _unmatched_revenue_sql(key: str) -> str:
    return f"coalesce(sum(price) FILTER ({key} IS NULL OR {key} NOT IN ({_DIMENSION_KEY_QUERIES[key]})), 0)::DECIMAL(18, 4)"


REVENUE_RECONCILIATION = f"""
SELECT sale_month, fact_revenue, {_monthly_revenue_sql(DAILY_CHANNEL, SALE_MONTH)} AS channel_revenue,
    {_monthly_revenue_sql(MONTHLY_CATEGORY, "m.sale_month")} AS category_revenue,
    {_monthly_revenue_sql(SEGMENT_MONTHLY, "m.sale_month")} AS segment_revenue,
    no_article_revenue, no_customer_revenue, true AS is_balanced
FROM (
    SELECT {SALE_MONTH} AS sale_month, coalesce(sum(price), 0)::DECIMAL(18, 4) AS fact_revenue,
        {_unmatched_revenue_sql("article_id")} AS no_article_revenue,
        {_unmatched_revenue_sql("customer_id")} AS no_customer_revenue
    FROM ({SALES}) GROUP BY 1
) fact
"""

_MART_SCHEMAS = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_reference, {list(spec.columns)} AS names"
    for spec, _ in MART_STATEMENTS
)
_MART_ROWS = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_reference, to_json(m) AS fields FROM ({sql}) m"
    for spec, sql in MART_STATEMENTS
)

PUBLICATION_REPORT = f"""
WITH grain_values AS (
    SELECT model_name, count(*) AS n, count(*) FILTER ((fields ->> 'rfm_segment') IS NULL) AS nulls
    FROM semantic_models JOIN ({_MART_ROWS}) USING (table_reference)
    GROUP BY model_name, list_transform(grain, lambda name: fields ->> name)
),
figures AS (
    SELECT model_name, sum(n) AS row_cnt, count(*) FILTER (n > 1) AS repeats, sum(nulls) AS nulls
    FROM grain_values GROUP BY model_name
)
SELECT model_name, table_reference, names IS NOT NULL AS is_published,
    if(is_published, coalesce(row_cnt, 0), NULL)::BIGINT AS row_count,
    if(is_published, len(list_filter(model_columns, lambda c: list_contains(names, c.column_name) IS NOT true)),
        NULL)::INT AS missing_columns,
    if(len(grain) > 0 AND len(list_filter(grain, lambda name: list_contains(names, name))) = len(grain),
        coalesce(repeats, 0), NULL) AS repeated_keys,
    if(list_contains(names, 'rfm_segment'), coalesce(nulls, 0), NULL)::BIGINT AS null_segments
FROM semantic_models LEFT JOIN ({_MART_SCHEMAS}) USING (table_reference) LEFT JOIN figures USING (model_name)
"""
