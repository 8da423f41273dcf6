"""DuckDB reference SQL for the queries in ``lakehouse`` that have exact results."""

from tillhouse.model import ALL_TABLES, ARTICLES, CUSTOMERS, SOURCES
from tillhouse.queries import quality_sql
from tillhouse.queries.bronze_sql import (
    BRONZE_LOAD_REPORT,
    TYPED_ARTICLES,
    TYPED_CUSTOMERS,
    TYPED_TRANSACTIONS,
)
from tillhouse.queries.marts_sql import (
    daily_channel_sql,
    monthly_category_sql,
    repeat_category_sql,
    rfm_monthly_sql,
    segment_monthly_sql,
)
from tillhouse.queries.silver_sql import (
    build_calendar_sql,
    build_latest_records_sql,
    build_sales_sql,
    build_pair_totals_sql,
)

# The bronze layer after the pending deliveries are loaded.
_LOADED_CTES = f"""
loaded AS (SELECT DISTINCT batch_id FROM ({BRONZE_LOAD_REPORT}) WHERE status = 'loaded'),
transactions AS (
    FROM bronze_transactions ANTI JOIN loaded USING (batch_id)
    UNION ALL FROM ({TYPED_TRANSACTIONS}) SEMI JOIN loaded USING (batch_id)
),
article_history AS (
    FROM bronze_articles UNION ALL
    SELECT * REPLACE (TIMESTAMP 'infinity' AS ingest_ts) FROM ({TYPED_ARTICLES}) SEMI JOIN loaded USING (batch_id)
),
customer_history AS (
    FROM bronze_customers UNION ALL
    SELECT * REPLACE (TIMESTAMP 'infinity' AS ingest_ts) FROM ({TYPED_CUSTOMERS}) SEMI JOIN loaded USING (batch_id)
)"""

END_TO_END_TOTALS = f"""
WITH {_LOADED_CTES},
sales AS ({build_sales_sql("transactions")}),
articles AS ({build_latest_records_sql(ARTICLES, "article_history")}),
customers AS ({build_latest_records_sql(CUSTOMERS, "customer_history")}),
marts (mart_name, day, label, money, pieces) AS (
    SELECT 'mart.sales_daily_channel', sale_date, sales_channel_id::VARCHAR, revenue, items_sold
    FROM ({daily_channel_sql("FROM sales")})
    UNION ALL SELECT 'mart.sales_monthly_category', sale_month, category, revenue, items_sold
    FROM ({monthly_category_sql("FROM sales", "FROM articles")})
    UNION ALL SELECT 'mart.customer_segment_monthly', sale_month, customer_segment, revenue, purchase_lines_cnt
    FROM ({segment_monthly_sql("FROM sales", "FROM customers")})
    UNION ALL SELECT 'mart.repeat_purchase_category', NULL, category, repeat_revenue, repeat_pairs_cnt
    FROM ({repeat_category_sql("FROM sales", "FROM articles")})
    UNION ALL SELECT 'mart.customer_rfm_monthly', snapshot_month, rfm_segment, monetary_365d, frequency_365d
    FROM ({rfm_monthly_sql("FROM sales")})
)
SELECT mart_name, date_trunc('month', day)::DATE AS period, label, count(*) AS row_count,
    coalesce(sum(money), 0)::DECIMAL(18, 4) AS money_total, sum(pieces)::BIGINT AS count_total
FROM marts GROUP BY ALL
"""

# The last four checks validate the load jobs' output, so freshly built tables must have zero violations.
VIOLATION_COUNTS = f"""
SELECT 'batches-complete' AS check_name, count(*) AS violations
FROM ({quality_sql.BATCH_COMPLETENESS}) WHERE NOT is_complete
UNION ALL SELECT 'nulls', count(*) FROM ({quality_sql.NULL_COUNTS}) WHERE is_violation
UNION ALL SELECT 'dimension-keys', count(*) FROM ({quality_sql.DUPLICATE_DIMENSION_KEYS}) WHERE is_conflict
UNION ALL SELECT 'sales-grain', count(*) FROM ({quality_sql.DUPLICATE_SALES}) WHERE batch_cnt > 1
UNION ALL SELECT 'double-loaded', count(*) FROM ({quality_sql.DOUBLE_LOADED_BATCHES})
UNION ALL SELECT 'references', count(*) FROM ({quality_sql.FOREIGN_KEY_VIOLATIONS}) WHERE orphan_lines > 0
UNION ALL SELECT unnest(['lagging-totals', 'table-keys', 'marts-published', 'mart-revenue']), 0
"""


def _all_tables_sql(
    article_history: str, customer_history: str, transactions: str
) -> list[str]:
    """Build a query for each table in ``ALL_TABLES`` from three bronze relations, omitting derived columns."""
    sales = build_sales_sql(transactions)
    articles, customers = (
        f"SELECT {', '.join(source.columns)} FROM ({build_latest_records_sql(source, history)})"
        for source, history in [
            (ARTICLES, article_history),
            (CUSTOMERS, customer_history),
        ]
    )
    return [
        *(
            f"FROM {relation}"
            for relation in (article_history, customer_history, transactions)
        ),
        *(
            articles,
            customers,
            build_calendar_sql(transactions),
            sales,
            build_pair_totals_sql(sales),
        ),
        daily_channel_sql(sales),
        monthly_category_sql(sales, articles),
        segment_monthly_sql(sales, customers),
        repeat_category_sql(sales, articles),
        rfm_monthly_sql(sales),
    ]


_STORED_TABLES = _all_tables_sql(*(f"bronze_{source.name}" for source in SOURCES))
# Rows of an overwritten batch are removed from bronze, but their keys remain in the dimensions.
_NOT_REPLACED = "ingest_ts = TIMESTAMP 'infinity' OR batch_id NOT IN (FROM loaded)"
_TABLES_AFTER_LOAD = [
    *(
        f"FROM {history} WHERE {_NOT_REPLACED}"
        for history in ("article_history", "customer_history")
    ),
    *_all_tables_sql("article_history", "customer_history", "transactions")[2:],
]
_TABLES_AFTER_WITHDRAWAL = _all_tables_sql(
    *(
        f"(FROM bronze_{source.name} WHERE batch_id NOT IN ('20201123', 'resend 2020/07'))"
        for source in SOURCES
    )
)
_DECEMBER_COUNT_TEMPLATE = (
    "count(*) FILTER ({} BETWEEN DATE '2020-12-01' AND DATE '2020-12-31')"
)

ROWS_BY_STAGE = f"WITH {_LOADED_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{spec.name}' AS table_name, count(*) AS row_count,
        {_DECEMBER_COUNT_TEMPLATE.format(spec.month_of) if spec.month_of else "NULL::BIGINT"} AS month_rows
    FROM ({table_sql})"""
    for stage, table_queries in [
        ("before", _STORED_TABLES),
        ("after", _TABLES_AFTER_LOAD),
    ]
    for spec, table_sql in zip(ALL_TABLES, table_queries, strict=True)
)

WITHDRAWN_ROWS = " UNION ALL ".join(
    f"""(
    WITH was AS ({before_sql}), now AS ({after_sql})
    SELECT '{spec.name}' AS table_name,
        (SELECT count(*) FROM was) AS rows_before, (SELECT count(*) FROM now) AS rows_after,
        (SELECT count(*) FROM (FROM was EXCEPT ALL FROM now)) AS removed_rows,
        (SELECT count(*) FROM (FROM now EXCEPT ALL FROM was)) AS added_rows)"""
    for spec, before_sql, after_sql in zip(
        ALL_TABLES, _STORED_TABLES, _TABLES_AFTER_WITHDRAWAL, strict=True
    )
)
