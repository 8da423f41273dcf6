"""DuckDB SQL equivalents of the queries in ``reports``."""

from tillhouse.queries.marts_sql import (
    DAILY_CHANNEL,
    MONTHLY_CATEGORY,
    REPEAT_CATEGORY,
    RFM_MONTHLY,
    SALE_MONTH,
    SEGMENT_MONTHLY,
)
from tillhouse.queries.silver_sql import ARTICLE_DIMENSION, SALES

RECENT_CHANNEL_REVENUE = f"""
SELECT sales_channel_id, newest - 59 AS period_start, newest AS period_end, sum(revenue)::DECIMAL(18, 4) AS revenue,
    sum(items_sold)::BIGINT AS items_sold
FROM (SELECT *, max(sale_date) OVER () AS newest FROM ({DAILY_CHANNEL})) WHERE newest - sale_date < 60 GROUP BY ALL
"""

LAST_MONTH_CHANNEL_BUYERS = f"""
SELECT *, rank() OVER (ORDER BY buyers_cnt DESC)::INT AS buyers_rank
FROM (
    SELECT sales_channel_id, {SALE_MONTH} AS sale_month, count(DISTINCT customer_id) AS buyers_cnt
    FROM ({SALES}) GROUP BY 1, 2 QUALIFY sale_month + INTERVAL 1 MONTH = max(sale_month) OVER ()
)
"""

CHANNEL_PRICE_TREND = f"""
SELECT sale_date, sales_channel_id, avg_item_price, lag(sale_date) OVER channel AS previous_date,
    lag(avg_item_price) OVER channel AS previous_price,
    (avg_item_price - previous_price)::DECIMAL(18, 4) AS price_change
FROM ({DAILY_CHANNEL}) WINDOW channel AS (PARTITION BY sales_channel_id ORDER BY sale_date)
"""

TOP_SEPTEMBER_CATEGORIES = f"""
SELECT sale_month,
    row_number() OVER (PARTITION BY sale_month ORDER BY revenue DESC NULLS LAST, category NULLS LAST)::INT AS place,
    category, revenue
FROM ({MONTHLY_CATEGORY}) WHERE month(sale_month) = 9 QUALIFY place <= 5
"""

CATEGORY_GROWTH = f"""
WITH mart AS ({MONTHLY_CATEGORY})
SELECT m.sale_month, m.category, m.revenue, p.revenue AS previous_revenue,
    (m.revenue - p.revenue)::DECIMAL(18, 4) AS revenue_change,
    revenue_change::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS change_ratio
FROM mart m LEFT JOIN mart p
    ON p.sale_month + INTERVAL 1 MONTH = m.sale_month AND p.category IS NOT DISTINCT FROM m.category
"""

CATEGORY_DISTINCT_ARTICLES = f"""
SELECT product_group_name AS category, period_kind,
    CASE period_kind WHEN 'month' THEN {SALE_MONTH} WHEN 'year' THEN date_trunc('year', sale_date)::DATE END
        AS period_start,
    count(DISTINCT article_id) AS active_sku_cnt
FROM (SELECT *, unnest(['month', 'year', 'all']) AS period_kind FROM ({SALES}))
JOIN ({ARTICLE_DIMENSION}) USING (article_id) GROUP BY ALL
"""

REPEAT_RANKS = f"""
SELECT category, repeat_pairs_cnt, repeat_revenue, avg_purchase_cnt,
    rank() OVER (ORDER BY repeat_pairs_cnt DESC)::INT AS pairs_rank,
    rank() OVER (ORDER BY repeat_revenue DESC NULLS LAST)::INT AS revenue_rank,
    rank() OVER (ORDER BY avg_purchase_cnt DESC)::INT AS frequency_rank
FROM ({REPEAT_CATEGORY})
"""

SEGMENT_RANKS = f"""
SELECT sale_month, customer_segment, revenue,
    rank() OVER (PARTITION BY sale_month ORDER BY revenue DESC NULLS LAST)::INT AS revenue_rank,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY sale_month), 0)::DOUBLE AS revenue_share
FROM ({SEGMENT_MONTHLY})
"""

LAST_MONTH_SEGMENT_BUYERS = f"""
SELECT customer_segment, sale_month, buyers_cnt FROM ({SEGMENT_MONTHLY})
QUALIFY sale_month + INTERVAL 1 MONTH = max(sale_month) OVER ()
"""

SEGMENT_SPEND_TREND = f"""
WITH mart AS ({SEGMENT_MONTHLY})
SELECT m.sale_month, m.customer_segment, m.revenue_per_buyer, p.revenue_per_buyer AS previous_value,
    (m.revenue_per_buyer - p.revenue_per_buyer)::DECIMAL(18, 4) AS value_change
FROM mart m LEFT JOIN mart p
    ON p.sale_month + INTERVAL 1 MONTH = m.sale_month AND p.customer_segment = m.customer_segment
"""

RFM_SEGMENT_TREND = f"""
WITH sizes AS (SELECT snapshot_month, rfm_segment, count(*) AS n FROM ({RFM_MONTHLY}) GROUP BY ALL),
grid AS (
    SELECT snapshot_month, unnest(['Champions', 'Loyal', 'At Risk', 'Lost']) AS rfm_segment
    FROM (SELECT DISTINCT snapshot_month FROM sizes)
)
SELECT snapshot_month, rfm_segment, coalesce(n, 0) AS customer_cnt,
    lag(coalesce(n, 0)) OVER (PARTITION BY rfm_segment ORDER BY snapshot_month) AS previous_cnt,
    (customer_cnt > previous_cnt) IS true AS has_grown
FROM grid LEFT JOIN sizes USING (snapshot_month, rfm_segment)
"""

RFM_REVENUE_SHARE = f"""
SELECT snapshot_month, rfm_segment, sum(monetary_365d)::DECIMAL(18, 4) AS monetary_total,
    monetary_total::DOUBLE / nullif(sum(sum(monetary_365d)) OVER (PARTITION BY snapshot_month), 0)::DOUBLE
        AS revenue_share
FROM ({RFM_MONTHLY}) GROUP BY snapshot_month, rfm_segment
"""
