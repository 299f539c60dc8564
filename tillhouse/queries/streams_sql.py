"""DuckDB SQL equivalents of the final ``streams`` results, excluding estimated columns."""

from tillhouse.queries.loads_sql import SALES_LOAD
from tillhouse.queries.runs_sql import CLEANED_ORDERS, EXACT_TOTAL, sent_sales_cte
from tillhouse.queries.shared_sql import (
    FEED,
    FEED_SALES,
    LANDED_FEED,
    SALES,
    SPELLING,
    split_entries_sql,
    parse_timestamp_sql,
)

STREAM_BATCH_INGEST = f"""
WITH {LANDED_FEED}
SELECT object_key, record_pos,
       CASE record_type WHEN 'SALE' THEN 'sales' WHEN 'EXPENSE' THEN 'expenses' ELSE 'other' END
           AS target, record_id, transaction_id, branch_id, total_amount, amount
FROM feed"""

SALES_AFTER_STREAMED_LOAD = f"""
WITH {CLEANED_ORDERS}, {sent_sales_cte("-infinity")}, {SALES_LOAD}
SELECT transaction_id, record_id, branch_id, order_items_typo_fixed, transaction_status,
       order_subtotal, {EXACT_TOTAL} AS exact_total, total_amount_imputed
FROM sales_after"""

LANDED_SALES_TO_ESTIMATE = f"""
WITH {LANDED_FEED}, {SALES}
SELECT object_key, record_pos, branch_id, order_channel, payment_method,
       len({split_entries_sql("order_items")})::INT AS n_items
FROM sales WHERE known IS NULL"""

STREAM_OVERLAP_DEDUP = f"""
WITH {FEED}
SELECT record_type, if(record_type = 'SALE', transaction_id, lower(record_id)) AS business_key,
       feed_seq, batch_id, branch_id, if(record_type = 'SALE', total_amount, feed.amount) AS amount
FROM feed WHERE record_type IN ('SALE', 'EXPENSE') AND business_key IS NOT NULL
QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY record_type, business_key)"""

STREAM_DAILY_REVENUE = """
SELECT customer_arrival_time::DATE AS sale_date, region, count(*) AS n_completed,
       sum(total_amount) AS revenue
FROM wh_sales JOIN wh_branches USING (branch_id)
WHERE transaction_status = 'COMPLETED' AND region IS NOT NULL GROUP BY ALL"""

STREAM_WEEKLY_REVENUE = f"""
WITH {FEED_SALES},
transactions AS (
    SELECT date_trunc('week', first(arrival ORDER BY feed_seq))::DATE AS week_start,
           last(transaction_status ORDER BY feed_seq) = 'COMPLETED' AS completed,
           last(known ORDER BY feed_seq) AS total
    FROM (SELECT *, {parse_timestamp_sql("customer_arrival_time")} AS arrival FROM sales)
    WHERE transaction_id IS NOT NULL AND known IS NOT NULL AND arrival IS NOT NULL
    GROUP BY transaction_id)
SELECT week_start, count(*) AS transactions, count(*) FILTER (completed) AS n_completed,
       coalesce(sum(total) FILTER (completed), 0) AS revenue
FROM transactions GROUP BY 1"""

STREAM_BRANCH_QUALITY = f"""
WITH {FEED_SALES}, {SPELLING}
SELECT branch_id, ({parse_timestamp_sql("ingested_at")})::DATE AS ingest_date, count(*) AS n_sales,
       count(*) - count(total_amount) AS n_missing_total,
       count(*) - count(branch_name) AS n_missing_name,
       count(*) FILTER (order_items_typo_fixed) AS n_typo_fixed
FROM orders WHERE branch_id IS NOT NULL AND ingest_date IS NOT NULL GROUP BY ALL"""
