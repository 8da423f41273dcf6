"""DuckDB SQL equivalents of the queries in ``silver``, and SQL fragments reused by downstream layers."""

from tillhouse.model import ARTICLES, CUSTOMERS, Source
from tillhouse.queries.bronze_sql import TYPED_TRANSACTIONS


def build_exact_division_sql(amount: str, count: str, precision: int = 12) -> str:
    """Build SQL for ``amount / count``, rounded half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    scaled_amount = f"({amount} * 10000)::HUGEINT"
    rounded = f"sign({scaled_amount}) * ((2 * abs({scaled_amount}) + {count}) // (2 * nullif({count}, 0)))"
    return f"(({rounded})::DECIMAL(30, 0) * 0.0001)::DECIMAL({precision}, 4)"


def build_latest_first_order_sql(source: Source) -> str:
    """Build the ORDER BY list that sorts the latest record for each key first."""
    sort_columns = ("ingest_ts", "batch_id", "source_file_name", *source.columns)
    return ", ".join(f"{name} DESC NULLS LAST" for name in sort_columns)


def build_latest_records_sql(source: Source, relation: str) -> str:
    """Build a query that deduplicates ``relation`` to the latest record for each non-null key."""
    return f"""
SELECT * FROM {relation} WHERE {source.key} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {source.key} ORDER BY {build_latest_first_order_sql(source)}) = 1
"""


def build_sales_sql(transactions: str) -> str:
    """Build a query for the rows of the ``transactions`` relation that have a non-null sale date."""
    return f"SELECT t_dat AS sale_date, * EXCLUDE (t_dat) FROM {transactions} WHERE t_dat IS NOT NULL"


def build_pair_totals_sql(sales_sql: str) -> str:
    """Build a query that aggregates the result of ``sales_sql`` by customer and article."""
    return f"""
SELECT customer_id, article_id, min(sale_date) AS first_purchase_date, max(sale_date) AS last_purchase_date,
    count(*) AS purchase_cnt, sum(price)::DECIMAL(18, 4) AS total_revenue,
    {build_exact_division_sql("sum(price)", "count(price)")} AS avg_price
FROM ({sales_sql}) WHERE customer_id IS NOT NULL AND article_id IS NOT NULL GROUP BY customer_id, article_id
"""


def build_calendar_sql(transactions: str) -> str:
    """Build a date dimension query covering the date range of each batch in the ``transactions`` relation."""
    return f"""
WITH spans AS (SELECT min(t_dat) AS first_day, max(t_dat) AS last_day FROM {transactions} GROUP BY batch_id),
days AS (SELECT DISTINCT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d FROM spans)
SELECT d AS date_day, year(d)::INT AS date_year, month(d)::INT AS date_month, day(d)::INT AS date_day_of_month,
    isodow(d)::INT AS date_day_of_week, weekofyear(d)::INT AS week_of_year
FROM days
"""


SALES = build_sales_sql("bronze_transactions")
PAIR_TOTALS = build_pair_totals_sql(SALES)
LATEST_BATCH_ID = "(SELECT batch_id FROM bronze_transactions ORDER BY ingest_ts DESC, batch_id DESC LIMIT 1)"

ARTICLE_DIMENSION = f"""
SELECT * EXCLUDE (words, ingest_ts, source_file_name, batch_id),
    list_has_any(words, ['ladies', 'ladieswear']) AS is_ladieswear,
    list_has_any(words, ['men']) AS is_menswear,
    list_has_any(words, ['kids', 'kid', 'baby', 'children']) AS is_kids,
    NULL::VARCHAR AS color_family
FROM (
    SELECT *, regexp_extract_all(lower(concat(index_name, ' ', garment_group_name)), '[a-z]+') AS words
    FROM ({build_latest_records_sql(ARTICLES, "bronze_articles")})
)
"""

# Age bands are defined by their exclusive upper bounds.
_AGE_BAND = """
    CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under_18' WHEN age < 25 THEN '18_24'
         WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64'
         ELSE '65_plus' END"""

AUDITED_CUSTOMER_DIMENSION = f"""
SELECT *, {_AGE_BAND} AS age_band,
    active IS NOT DISTINCT FROM 1 AS is_active_customer, fn IS NOT NULL AS is_fn_flag_present
FROM ({build_latest_records_sql(CUSTOMERS, "bronze_customers")})
"""

CUSTOMER_DIMENSION = f"SELECT * EXCLUDE (ingest_ts, source_file_name, batch_id) FROM ({AUDITED_CUSTOMER_DIMENSION})"

CALENDAR = build_calendar_sql("bronze_transactions")

FACT_AFTER_MONTH_REFRESH = f"""
WITH incoming AS (
    SELECT * FROM ({build_sales_sql(f"({TYPED_TRANSACTIONS})")}) WHERE date_trunc('month', sale_date) = DATE '2020-12-01'
)
SELECT * FROM ({SALES})
WHERE date_trunc('month', sale_date) <> DATE '2020-12-01' OR batch_id NOT IN (SELECT batch_id FROM incoming)
UNION ALL SELECT * FROM incoming
"""

MONTH_PLAN = f"""
WITH held AS (
    SELECT batch_id, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS n FROM ({SALES}) GROUP BY ALL
),
requested AS (
    SELECT batch_id, unnest([DATE '2020-10-01', DATE '2020-11-01']) AS month_start, true AS is_requested
    FROM (SELECT DISTINCT batch_id FROM bronze_transactions)
),
decided AS (
    SELECT batch_id, month_start, coalesce(n, 0) AS line_cnt,
        CASE WHEN n IS NULL THEN 'absent' WHEN is_requested IS NULL THEN 'skip'
             WHEN bool_or(n IS NULL) OVER (PARTITION BY batch_id) THEN 'refused' ELSE 'process' END AS decision
    FROM held FULL JOIN requested USING (batch_id, month_start)
)
SELECT *, CASE WHEN decision = 'process'
    THEN row_number() OVER (PARTITION BY batch_id, decision ORDER BY month_start) END::INT AS process_no
FROM decided
"""

TOTALS_AFTER_REPLAY = build_pair_totals_sql(f"""
WITH sales AS ({SALES}),
replays AS (SELECT * FROM ({TYPED_TRANSACTIONS}) WHERE batch_id IN (SELECT batch_id FROM sales))
SELECT * FROM sales WHERE batch_id NOT IN (SELECT batch_id FROM replays) UNION ALL {build_sales_sql("replays")}
""")

TOTALS_REFRESH_PLAN = f"""
SELECT batch_id, left(customer_id, 2) AS prefix_value,
    if(batch_id IN (SELECT batch_id FROM ({SALES})), 'rebuild', 'merge') AS route,
    count(*) AS line_cnt, count(DISTINCT (customer_id, article_id)) AS impacted_pairs,
    count(DISTINCT (customer_id, article_id)) FILTER (purchase_cnt > 0) AS stored_pairs
FROM ({TYPED_TRANSACTIONS}) LEFT JOIN ({PAIR_TOTALS}) USING (customer_id, article_id)
WHERE customer_id IS NOT NULL AND article_id IS NOT NULL GROUP BY batch_id, prefix_value
"""

CUSTOMER_RECONCILIATION = f"""
SELECT customer_id, count(*) AS fact_lines, sum(price)::DECIMAL(18, 4) AS fact_revenue,
    count(DISTINCT article_id) AS pair_cnt, count(article_id) AS stats_lines,
    (sum(price) FILTER (article_id IS NOT NULL))::DECIMAL(18, 4) AS stats_revenue,
    max(sale_date) FILTER (article_id IS NOT NULL) AS last_purchase_date
FROM ({SALES}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STALE_PAIRS = f"""
WITH sales AS (
    SELECT *, batch_id <> {LATEST_BATCH_ID} AS is_counted, date_trunc('month', sale_date) AS sale_month FROM ({SALES})
)
SELECT customer_id, article_id, count(*) FILTER (is_counted) AS stored_cnt, count(*) AS fact_cnt,
    (sum(price) FILTER (NOT is_counted))::DECIMAL(18, 4) AS missing_revenue
FROM sales
WHERE (is_counted OR sale_month = (SELECT max(sale_month) FROM sales WHERE NOT is_counted))
    AND customer_id IS NOT NULL AND article_id IS NOT NULL
GROUP BY customer_id, article_id HAVING fact_cnt > stored_cnt
"""

SILVER_LOAD_REPORT = f"""
WITH bronze AS (
    SELECT batch_id, ingest_ts, 1 AS source, t_dat FROM bronze_transactions
    UNION ALL SELECT batch_id, ingest_ts, 2, NULL FROM bronze_customers
    UNION ALL SELECT batch_id, ingest_ts, 3, NULL FROM bronze_articles
),
turns AS (
    SELECT batch_id, row_number() OVER (ORDER BY max(ingest_ts), batch_id)::INT AS load_no,
        CASE WHEN count(DISTINCT source) < 3 THEN 'incomplete' WHEN count(t_dat) = 0 THEN 'no_months'
             ELSE 'loaded' END AS status,
        generate_series(min(t_dat), max(t_dat), INTERVAL 1 DAY) AS days
    FROM bronze GROUP BY batch_id
),
loaded AS (SELECT batch_id, load_no AS loaded_at, days FROM turns WHERE status = 'loaded'),
sales AS (SELECT customer_id, article_id, price, loaded_at FROM ({SALES}) JOIN loaded USING (batch_id)),
articles AS (
    SELECT min(loaded_at) AS loaded_at, article_id FROM bronze_articles JOIN loaded USING (batch_id) GROUP BY 2
),
customers AS (
    SELECT min(loaded_at) AS loaded_at, customer_id FROM bronze_customers JOIN loaded USING (batch_id) GROUP BY 2
),
pairs AS (
    SELECT min(loaded_at) AS loaded_at FROM sales
    WHERE customer_id IS NOT NULL AND article_id IS NOT NULL GROUP BY customer_id, article_id
)
SELECT batch_id, load_no, status,
    (SELECT count(article_id) FROM articles WHERE loaded_at <= load_no) AS article_rows,
    (SELECT count(customer_id) FROM customers WHERE loaded_at <= load_no) AS customer_rows,
    (SELECT count(DISTINCT d) FROM (SELECT loaded_at, unnest(days) AS d FROM loaded) WHERE loaded_at <= load_no)
        AS date_rows,
    (SELECT count(*) FROM sales WHERE loaded_at <= load_no) AS fact_rows,
    (SELECT coalesce(sum(price), 0) FROM sales WHERE loaded_at <= load_no)::DECIMAL(18, 4) AS fact_revenue,
    (SELECT count(*) FROM pairs WHERE loaded_at <= load_no) AS pair_rows
FROM turns
"""

TOTALS_REPAIRS = f"""
WITH incoming AS ({build_sales_sql(f"({TYPED_TRANSACTIONS})")}),
sales AS (FROM ({SALES}) ANTI JOIN incoming USING (batch_id) UNION ALL FROM incoming)
SELECT left(customer_id, 2) AS prefix_value,
    count(*) FILTER (was.purchase_cnt IS NULL) AS inserted_pairs,
    count(*) FILTER (now.purchase_cnt IS NULL) AS deleted_pairs,
    count(*) FILTER (was.purchase_cnt + now.purchase_cnt > 0 AND was IS DISTINCT FROM now) AS updated_pairs,
    count(now.purchase_cnt) AS pair_cnt, coalesce(sum(now.purchase_cnt), 0)::BIGINT AS line_cnt,
    coalesce(sum(now.total_revenue), 0)::DECIMAL(18, 4) AS revenue
FROM ({PAIR_TOTALS}) was FULL JOIN ({build_pair_totals_sql("FROM sales")}) now USING (customer_id, article_id) GROUP BY 1
"""


def _build_silver_after_run_sql(run_no: int) -> str:
    """Build a query for the labeled rows of each silver table after the given run.

    If the latest batch is valid, run 0 excludes it, run 1 loads its dimensions and its last month of sales without
    updating the totals, and run 2 loads it in full.
    """
    dim_filter = f"(batch_id <> {LATEST_BATCH_ID} OR ((FROM is_fit) AND {run_no} > 0))"
    totals_filter = (
        f"(batch_id <> {LATEST_BATCH_ID} OR ((FROM is_fit) AND {run_no} > 1))"
    )
    fact_filter = f"({totals_filter} OR ({dim_filter} AND date_trunc('month', sale_date) = (FROM last_month)))"
    articles_sql = build_latest_records_sql(
        ARTICLES, f"(FROM bronze_articles WHERE {dim_filter} IS NOT FALSE)"
    )
    customers_sql = build_latest_records_sql(
        CUSTOMERS, f"(FROM bronze_customers WHERE {dim_filter} IS NOT FALSE)"
    )
    return f"""
SELECT {run_no}, 'dim_article', product_group_name, NULL::DECIMAL(18, 4) FROM ({articles_sql})
UNION ALL SELECT {run_no}, 'dim_customer', club_member_status, NULL FROM ({customers_sql})
UNION ALL SELECT {run_no}, 'dim_date', left(date_day::VARCHAR, 7), NULL
FROM ({build_calendar_sql(f"(FROM bronze_transactions WHERE {dim_filter})")})
UNION ALL SELECT {run_no}, 'fact_sales_line', left(sale_date::VARCHAR, 7), price FROM ({SALES}) WHERE {fact_filter}
UNION ALL SELECT {run_no}, 'fact_customer_article_stats', left(last_purchase_date::VARCHAR, 7), total_revenue
FROM ({build_pair_totals_sql(f"{SALES} AND {totals_filter}")})
"""


SILVER_BY_RUN = f"""
WITH is_fit AS (SELECT status = 'loaded' FROM ({SILVER_LOAD_REPORT}) WHERE batch_id = {LATEST_BATCH_ID}),
last_month AS (SELECT date_trunc('month', max(t_dat)) FROM bronze_transactions WHERE batch_id = {LATEST_BATCH_ID}),
contents (run_no, table_name, label, money) AS ({" UNION ALL ".join(map(_build_silver_after_run_sql, range(3)))})
SELECT run_no, table_name, label, count(*) AS row_count, coalesce(sum(money), 0)::DECIMAL(18, 4) AS money_total
FROM contents GROUP BY ALL
"""
