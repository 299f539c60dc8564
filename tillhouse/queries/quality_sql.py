"""DuckDB SQL equivalents of the queries in ``quality``."""

from tillhouse.queries.shared_sql import (
    FEED,
    FEED_SALES,
    OUTLIER_FENCE,
    SPELLING,
    half_even_ratio_sql,
    parse_timestamp_sql,
    trim_sql,
)
from tillhouse.schemas import DOUBLE, RECORD

_ARRIVAL = parse_timestamp_sql("customer_arrival_time")
_DEPARTURE = parse_timestamp_sql("customer_departure_time")
_EMPTY_ORDER = (
    f"transaction_status = 'COMPLETED' AND coalesce({trim_sql('order_items')}, '') = ''"
)
_ANOMALY = "order_subtotal <= 0 OR order_subtotal > (SELECT upper FROM fence)"
_NULL_RATE_FIELDS = {
    "total_amount_null_rate": "total_amount",
    "branch_name_null_rate": "branch_name",
    "membership_null_rate": "membership_id",
}
_BRANCH_RATES = ", ".join(
    f"{half_even_ratio_sql(f'count(*) - count({field})', 'count(*)', 4)} AS {rate}"
    for rate, field in _NULL_RATE_FIELDS.items()
)
_MEAN_RATES = ", ".join(
    f"{half_even_ratio_sql(f'sum(round({rate} * 10000))', 'count(*) * 10000', 4)} AS {rate}"
    for rate in _NULL_RATE_FIELDS
)
_FIELD_PROFILES = " UNION ALL ".join(f"""
    SELECT record_type, '{field.name}' AS column_name, '{field.dataType.typeName()}' AS data_type,
           count(*) - count({field.name}) AS null_count,
           {half_even_ratio_sql("null_count", "count(*)", 4)} AS null_rate,
           count(DISTINCT {field.name}) AS n_distinct,
           min({field.name if field.dataType == DOUBLE else "NULL::DOUBLE"}) AS min_value,
           max({field.name if field.dataType == DOUBLE else "NULL::DOUBLE"}) AS max_value
    FROM feed GROUP BY record_type""" for field in RECORD)

QUALITY_REVIEW_RUN = f"""
WITH {FEED_SALES}, {SPELLING}, {OUTLIER_FENCE},
counts AS (
    SELECT count(*) AS n_sales,
           count(*) FILTER (total_amount IS NULL) AS missing_total,
           count(*) FILTER (abs(predicted - total_amount) > 0.01) AS formula_mismatch,
           count(*) FILTER (order_items_typo_fixed) AS item_typo,
           count(*) FILTER (branch_name IS NULL) AS missing_branch_name,
           count(*) FILTER ((branch_id IN (SELECT branch_id FROM branch_registry)) IS NOT TRUE)
               AS unknown_branch,
           count(total_amount) FILTER (transaction_status = 'FAILED') AS failed_with_total,
           count(*) FILTER ({_DEPARTURE} < {_ARRIVAL}) AS negative_dwell,
           count(*) FILTER ({_ANOMALY}) AS subtotal_anomaly,
           count(*) FILTER ({_EMPTY_ORDER}) AS empty_completed_order,
           count(transaction_id) - count(DISTINCT transaction_id) AS repeated_transaction
    FROM orders)
SELECT finding, n_found, n_found / greatest(n_sales, 1) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_sales) INTO NAME finding VALUE n_found)"""

FIELD_PROFILE = f"""
WITH {FEED}
SELECT * FROM ({_FIELD_PROFILES}) WHERE record_type IN ('SALE', 'EXPENSE') AND n_distinct > 0"""

DUPLICATE_SUMMARY = """
WITH ids AS (
    SELECT record_type, if(record_type = 'SALE', transaction_id, record_id) AS id, count(*) AS n
    FROM raw_records GROUP BY ALL)
SELECT record_type, id_column, coalesce(sum(n), 0)::BIGINT AS total_rows, count(id) AS distinct_ids,
       count(id) FILTER (n > 1) AS duplicate_id_count,
       coalesce(sum(n - 1) FILTER (id IS NOT NULL), 0)::BIGINT AS duplicate_row_count,
       coalesce(list(id ORDER BY n DESC, id) FILTER (id IS NOT NULL AND n > 1), [])[:5]
           AS example_ids
FROM (VALUES ('SALE', 'transaction_id'), ('EXPENSE', 'record_id')) kinds(record_type, id_column)
LEFT JOIN ids USING (record_type) GROUP BY ALL"""

SUBTOTAL_ANOMALIES = f"""
WITH {FEED_SALES}, {OUTLIER_FENCE}
SELECT feed_seq, transaction_id, branch_id, order_subtotal,
       if(order_subtotal <= 0, 'non_positive', 'implausibly_large') AS reason,
       (SELECT {half_even_ratio_sql("round(upper * 1e8)", "100000000", 2)} FROM fence) AS upper_fence
FROM sales WHERE {_ANOMALY}"""

PLAUSIBILITY_SUMMARY = f"""
WITH {FEED_SALES}, {OUTLIER_FENCE}
SELECT count(order_subtotal) AS n_subtotals,
       count(*) FILTER (order_subtotal <= 0) AS n_non_positive,
       (SELECT q1 FROM fence) AS q1, (SELECT q3 FROM fence) AS q3,
       (SELECT upper FROM fence) AS upper_fence,
       count(*) FILTER ({_ANOMALY}) - n_non_positive AS n_implausibly_large,
       count(*) FILTER ({_EMPTY_ORDER}) AS n_empty_completed,
       count(*) FILTER ({_DEPARTURE} < {_ARRIVAL}) AS n_negative_dwell
FROM sales"""

EMPTY_COMPLETED_ORDERS = f"""
WITH {FEED_SALES}
SELECT feed_seq, transaction_id, branch_id, total_amount, transaction_status
FROM sales WHERE {_EMPTY_ORDER}"""

NEGATIVE_DWELL_SALES = f"""
WITH {FEED_SALES}
SELECT feed_seq, transaction_id, branch_id, came AS customer_arrival_time,
       went AS customer_departure_time, date_diff('second', came, went) AS dwell_seconds
FROM (SELECT *, {_ARRIVAL} AS came, {_DEPARTURE} AS went FROM sales) WHERE went < came"""

CHANNEL_SOURCE_CROSSTAB = f"""
WITH {FEED_SALES},
cells AS (
    SELECT order_channel, order_source, count(*) AS n FROM sales
    WHERE order_channel || order_source IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT order_channel, unnest((SELECT list(DISTINCT order_source) FROM cells)) AS order_source
    FROM (SELECT DISTINCT order_channel FROM cells))
SELECT order_channel, order_source, coalesce(n, 0) AS n_sales,
       order_channel = 'IN_STORE' AND order_source = 'ONLINE'
           OR order_channel = 'ONLINE' AND order_source = 'PHYSICAL' AS disagrees
FROM grid LEFT JOIN cells USING (order_channel, order_source)"""

CHANNEL_SOURCE_DISAGREEMENTS = f"""
WITH {FEED_SALES}
SELECT feed_seq, transaction_id, branch_id, order_channel, order_source FROM sales
WHERE order_channel = 'IN_STORE' AND order_source = 'ONLINE'
    OR order_channel = 'ONLINE' AND order_source = 'PHYSICAL'"""

BRANCH_QUALITY_PROFILE = f"""
WITH {FEED_SALES}
SELECT branch_id, count(*) AS n_sales_records, {_BRANCH_RATES},
       branch_id IN ('BR-06', 'BR-07', 'BR-15', 'BR-16', 'BR-17') AS is_flagged_branch,
       (SELECT count(*) FROM feed WHERE record_type = 'EXPENSE' AND branch_id = sales.branch_id)
           AS n_expense_records
FROM sales WHERE branch_id IS NOT NULL GROUP BY branch_id"""

FLAGGED_VS_OTHER_BRANCHES = f"""
SELECT if(is_flagged_branch, 'flagged_branches', 'other_branches') AS branch_group,
       count(*) AS n_branches, {_MEAN_RATES}
FROM ({BRANCH_QUALITY_PROFILE}) GROUP BY 1"""
