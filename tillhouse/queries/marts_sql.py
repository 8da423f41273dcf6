"""DuckDB reference SQL for the queries in ``marts``."""

from tillhouse import model
from tillhouse.model import ARTICLES
from tillhouse.queries.silver_sql import (
    ARTICLE_DIMENSION,
    CUSTOMER_DIMENSION,
    LATEST_BATCH_ID,
    SALES,
    build_latest_records_sql,
    build_exact_division_sql,
    build_pair_totals_sql,
)

SALE_MONTH = "date_trunc('month', sale_date)::DATE"
REVENUE = "sum(price)::DECIMAL(18, 4)"
_BUYER_COUNT = "count(DISTINCT customer_id)"
_MEAN_PRICE = build_exact_division_sql("sum(price)", "count(price)")
# Default RFM segment thresholds. The first matching rule applies.
_RFM_SEGMENT = """
    CASE WHEN recency_days <= 30 AND frequency_365d >= 5 AND monetary_365d >= 200 THEN 'Champions'
         WHEN recency_days <= 60 AND frequency_365d >= 3 THEN 'Loyal'
         WHEN recency_days BETWEEN 61 AND 180 THEN 'At Risk' ELSE 'Lost' END"""


def daily_channel_sql(sales: str) -> str:
    """Build the daily channel mart SQL from the ``sales`` subquery."""
    return f"""
SELECT sale_date, sales_channel_id, {REVENUE} AS revenue, count(*) AS items_sold, {_BUYER_COUNT} AS buyers_cnt,
    {_MEAN_PRICE} AS avg_item_price
FROM ({sales}) GROUP BY ALL
"""


def monthly_category_sql(sales: str, articles: str) -> str:
    """Build the monthly category mart SQL from the ``sales`` and ``articles`` subqueries."""
    return f"""
SELECT {SALE_MONTH} AS sale_month, product_group_name AS category, {REVENUE} AS revenue, count(*) AS items_sold,
    {_BUYER_COUNT} AS buyers_cnt, count(DISTINCT article_id) AS active_sku_cnt
FROM ({sales}) JOIN ({articles}) USING (article_id) GROUP BY ALL
"""


def segment_monthly_sql(sales: str, customers: str) -> str:
    """Build the monthly segment mart SQL from the ``sales`` and ``customers`` subqueries."""
    return f"""
SELECT {SALE_MONTH} AS sale_month, coalesce(club_member_status, 'unknown') AS customer_segment, {REVENUE} AS revenue,
    {_BUYER_COUNT} AS buyers_cnt, count(*) AS purchase_lines_cnt,
    {build_exact_division_sql("sum(price)", _BUYER_COUNT, 18)} AS revenue_per_buyer, {_MEAN_PRICE} AS avg_item_price
FROM ({sales}) JOIN ({customers}) USING (customer_id) GROUP BY ALL
"""


def repeat_category_sql(sales: str, articles: str) -> str:
    """Build the repeat purchase mart SQL from the ``sales`` and ``articles`` subqueries."""
    return f"""
SELECT product_group_name AS category, count(*) AS repeat_pairs_cnt, {_BUYER_COUNT} AS repeat_customers_cnt,
    {build_exact_division_sql("sum(purchase_cnt)", "count(*)")} AS avg_purchase_cnt,
    sum(total_revenue)::DECIMAL(18, 4) AS repeat_revenue
FROM ({build_pair_totals_sql(sales)}) JOIN ({articles}) USING (article_id) WHERE purchase_cnt > 1 GROUP BY ALL
"""


def rfm_monthly_sql(sales: str) -> str:
    """Build the RFM mart SQL by range-joining the ``sales`` subquery to its month-end dates."""
    return f"""
SELECT *, {_RFM_SEGMENT} AS rfm_segment
FROM (
    SELECT customer_id, snapshot_month, min(snapshot_month - sale_date)::INT AS recency_days,
        count(*) AS frequency_365d, {REVENUE} AS monetary_365d
    FROM ({sales}) JOIN (SELECT DISTINCT last_day(sale_date) AS snapshot_month FROM ({sales}))
        ON snapshot_month - sale_date BETWEEN 0 AND 364
    GROUP BY ALL
)
"""


DAILY_CHANNEL = daily_channel_sql(SALES)
MONTHLY_CATEGORY = monthly_category_sql(SALES, ARTICLE_DIMENSION)
SEGMENT_MONTHLY = segment_monthly_sql(SALES, CUSTOMER_DIMENSION)
REPEAT_CATEGORY = repeat_category_sql(SALES, ARTICLE_DIMENSION)
RFM_MONTHLY = rfm_monthly_sql(SALES)
MART_STATEMENTS = (
    (model.DAILY_CHANNEL, DAILY_CHANNEL),
    (model.MONTHLY_CATEGORY, MONTHLY_CATEGORY),
    (model.SEGMENT_MONTHLY, SEGMENT_MONTHLY),
    (model.REPEAT_CATEGORY, REPEAT_CATEGORY),
    (model.RFM_MONTHLY, RFM_MONTHLY),
)

WEEKDAY_AUDIENCE = f"""
SELECT year(sale_date)::INT AS date_year, isodow(sale_date)::INT AS date_day_of_week, age_band, is_kids,
    {REVENUE} AS revenue, count(*) AS items_sold, {_BUYER_COUNT} AS buyers_cnt
FROM ({SALES}) JOIN ({ARTICLE_DIMENSION}) USING (article_id) JOIN ({CUSTOMER_DIMENSION}) USING (customer_id)
GROUP BY ALL
"""

LOAD_DELAY = f"""
SELECT {SALE_MONTH} AS sale_month, batch_id, {REVENUE} AS revenue, count(*) AS items_sold,
    min(ingest_ts::DATE - sale_date)::INT AS min_delay_days, max(ingest_ts::DATE - sale_date)::INT AS max_delay_days
FROM ({SALES}) GROUP BY ALL
"""

_PREVIOUS_SALES = f"{SALES} AND batch_id <> {LATEST_BATCH_ID}"
_PREVIOUS_ARTICLES = build_latest_records_sql(
    ARTICLES, f"(FROM bronze_articles WHERE batch_id <> {LATEST_BATCH_ID})"
)

CATEGORY_CHANGES = f"""
SELECT coalesce(n.sale_month, o.sale_month) AS sale_month, coalesce(n.category, o.category) AS category,
    n.revenue, n.items_sold, n.buyers_cnt, n.active_sku_cnt, o.revenue AS old_revenue,
    CASE WHEN o.sale_month IS NULL THEN 'insert' WHEN n.sale_month IS NULL THEN 'delete' ELSE 'update' END
        AS change_type
FROM ({MONTHLY_CATEGORY}) n FULL JOIN ({monthly_category_sql(_PREVIOUS_SALES, _PREVIOUS_ARTICLES)}) o
    ON n.sale_month = o.sale_month AND n.category IS NOT DISTINCT FROM o.category
WHERE n IS DISTINCT FROM o
"""

RFM_CHANGES = f"""
SELECT n.*, o.rfm_segment AS old_segment
FROM ({RFM_MONTHLY}) n LEFT JOIN ({rfm_monthly_sql(_PREVIOUS_SALES)}) o
    ON n.snapshot_month = o.snapshot_month AND n.customer_id IS NOT DISTINCT FROM o.customer_id
WHERE n IS DISTINCT FROM o
"""
