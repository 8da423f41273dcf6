"""DuckDB reference SQL for the queries in ``customers`` that have exact results."""

from tillhouse.model import CUSTOMERS
from tillhouse.queries.marts_sql import REVENUE, RFM_MONTHLY, SALE_MONTH
from tillhouse.queries.silver_sql import (
    ARTICLE_DIMENSION,
    CUSTOMER_DIMENSION,
    SALES,
    build_latest_first_order_sql,
)

STATUS_HISTORY = f"""
WITH per_batch AS (
    FROM bronze_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, batch_id ORDER BY {build_latest_first_order_sql(CUSTOMERS)}) = 1
),
run_starts AS (
    FROM per_batch QUALIFY [club_member_status]
        IS DISTINCT FROM lag([club_member_status]) OVER (PARTITION BY customer_id ORDER BY ingest_ts, batch_id)
)
SELECT customer_id, row_number() OVER runs::INT AS version_no, club_member_status, batch_id AS first_batch_id,
    ingest_ts AS valid_from, lead(ingest_ts) OVER runs AS valid_to
FROM run_starts WINDOW runs AS (PARTITION BY customer_id ORDER BY ingest_ts, batch_id)
"""

POINT_IN_TIME_REVENUE = f"""
WITH known AS (
    SELECT customer_id, ingest_ts, coalesce(club_member_status, 'unknown') AS segment_then FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, ingest_ts ORDER BY {build_latest_first_order_sql(CUSTOMERS)}) = 1
)
SELECT {SALE_MONTH} AS sale_month, segment_then, coalesce(club_member_status, 'unknown') AS segment_now,
    count(*) AS line_cnt, {REVENUE} AS revenue
FROM ({SALES}) s JOIN ({CUSTOMER_DIMENSION}) USING (customer_id)
ASOF LEFT JOIN known k ON s.customer_id = k.customer_id AND s.ingest_ts >= k.ingest_ts
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, min({SALE_MONTH}) AS cohort_month FROM ({SALES}) WHERE customer_id IS NOT NULL GROUP BY 1)
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS month_offset, cohort_size,
    count(DISTINCT customer_id) AS buyers_cnt, buyers_cnt / cohort_size AS retention, {REVENUE} AS revenue
FROM ({SALES}) JOIN members USING (customer_id) GROUP BY 1, 2, 3
"""

REPEAT_INTERVALS = f"""
WITH gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id, article_id ORDER BY sale_date) AS gap
    FROM ({SALES}) WHERE customer_id IS NOT NULL QUALIFY gap > 0
)
SELECT product_group_name AS category, count(DISTINCT (customer_id, article_id)) AS pair_cnt, count(*) AS gap_cnt,
    avg(gap) AS mean_gap_days, (list(gap ORDER BY gap)[(count(*) + 1) // 2])::INT AS median_gap_days,
    max(gap)::INT AS max_gap_days
FROM gaps JOIN ({ARTICLE_DIMENSION}) USING (article_id) GROUP BY 1
"""

SEGMENT_TRANSITIONS = f"""
WITH rfm AS ({RFM_MONTHLY}),
steps AS (
    SELECT snapshot_month AS later, lag(snapshot_month) OVER (ORDER BY snapshot_month) AS earlier
    FROM (SELECT DISTINCT snapshot_month FROM rfm) QUALIFY earlier IS NOT NULL
),
leaving AS (SELECT later, customer_id, rfm_segment AS source FROM rfm JOIN steps ON snapshot_month = earlier),
arriving AS (SELECT later, customer_id, rfm_segment AS target FROM rfm JOIN steps ON snapshot_month = later)
SELECT later AS snapshot_month, coalesce(source, 'New') AS from_segment, coalesce(target, 'Gone') AS to_segment,
    count(*) AS customer_cnt
FROM leaving FULL JOIN arriving USING (later, customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL
"""

SEGMENT_PROJECTION = f"""
WITH RECURSIVE newest AS (FROM ({RFM_MONTHLY}) QUALIFY snapshot_month = max(snapshot_month) OVER ()),
states AS (SELECT unnest(['Champions', 'Loyal', 'At Risk', 'Lost', 'Gone']) AS state),
moves AS (SELECT from_segment, to_segment, sum(customer_cnt) AS n FROM ({SEGMENT_TRANSITIONS}) GROUP BY ALL),
chances AS MATERIALIZED (
    SELECT a.state AS source, b.state AS target,
        coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY a.state), (a.state = b.state)::DOUBLE) AS chance
    FROM states a JOIN states b ON true LEFT JOIN moves ON from_segment = a.state AND to_segment = b.state
),
projected AS (
    SELECT 0 AS step_no, state, (count(customer_id) FILTER (rfm_segment = state))::DOUBLE AS expected_customers
    FROM states, newest GROUP BY state
    UNION ALL
    SELECT step_no + 1, target, sum(expected_customers * chance)
    FROM projected JOIN chances ON state = source WHERE step_no < 12 GROUP BY step_no, target
)
FROM projected
"""
