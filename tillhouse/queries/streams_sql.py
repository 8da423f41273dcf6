"""DuckDB SQL equivalents of the queries in ``streams`` that have no batch counterpart."""

from tillhouse.model import TRANSACTIONS
from tillhouse.queries.bronze_sql import is_valid_record_sql, typed_value_sql
from tillhouse.queries.marts_sql import REVENUE, SALE_MONTH
from tillhouse.queries.silver_sql import (
    ARTICLE_DIMENSION,
    SALES,
    build_sales_sql,
    build_pair_totals_sql,
)

_IS_VALID = is_valid_record_sql(TRANSACTIONS)

INGEST_REPORT = f"""
SELECT strftime(load_date, '%Y%m%d') AS batch_id, count(*) FILTER (is_valid) AS loaded_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows, count(*) FILTER (is_valid AND sale_date IS NULL) AS undated_rows,
    min(sale_date) FILTER (is_valid) AS first_date, max(sale_date) FILTER (is_valid) AS last_date,
    (sum(amount) FILTER (is_valid))::DECIMAL(18, 4) AS revenue
FROM (
    SELECT load_date, {_IS_VALID} AS is_valid, {typed_value_sql(TRANSACTIONS, "t_dat")} AS sale_date,
        {typed_value_sql(TRANSACTIONS, "price")} AS amount
    FROM raw_transactions
) GROUP BY load_date
"""

_VALID_LINES = f"""(
SELECT {", ".join(f"{typed_value_sql(TRANSACTIONS, name)} AS {name}" for name in TRANSACTIONS.columns)}
FROM raw_transactions WHERE {_IS_VALID}
)"""

DELIVERED_PAIR_TOTALS = build_pair_totals_sql(build_sales_sql(_VALID_LINES))

CATEGORY_REVENUE = f"""
SELECT {SALE_MONTH} AS sale_month, a.article_id IS NOT NULL AS is_known_article, product_group_name AS category,
    count(*) AS items_sold, {REVENUE} AS revenue
FROM ({SALES}) s LEFT JOIN ({ARTICLE_DIMENSION}) a ON s.article_id = a.article_id GROUP BY ALL
"""
