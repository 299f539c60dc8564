"""DuckDB SQL equivalents of the queries in ``runs``, excluding columns based on model estimates."""

from tillhouse.queries.loads_sql import EXPENSES_LOAD, ITEMS_LOAD, MENU_LOAD, SALES_LOAD
from tillhouse.queries.shared_sql import (
    OUTLIER_FENCE,
    LANDED_FEED,
    SALES,
    SPELLING,
    half_even_ratio_sql,
    trim_sql,
)

CLEANED_ORDERS = f"{LANDED_FEED}, {SALES}, {SPELLING}"
EXACT_TOTAL = """
    if(imputation_method IN ('regression', 'branch_median_fallback'), NULL, total_amount)"""


def sent_sales_cte(since: str) -> str:
    """Build the CTE of cleaned sales for the loader, using 0 in place of estimated totals."""
    return f"""
    sent_sales AS MATERIALIZED (
        SELECT * REPLACE (coalesce(known, 0) AS total_amount), feed_seq AS line_seq,
               orders.total_amount IS NULL AS total_amount_imputed,
               CASE WHEN known IS NULL THEN 'regression'
                    WHEN orders.total_amount IS NULL THEN 'algebraic' END AS imputation_method
        FROM orders WHERE last_modified >= '{since}')"""


CLEANED_SALES = f"""
WITH {CLEANED_ORDERS}
SELECT object_key, record_pos, transaction_id, branch_id, r.branch_name, r.branch_manager,
       order_items_clean, order_items_typo_fixed, known AS exact_total,
       total_amount IS NULL AS total_amount_imputed
FROM orders LEFT JOIN branch_registry r USING (branch_id)"""

CLEAN_EXPENSES_RUN = f"""
WITH {LANDED_FEED}
SELECT object_key, record_pos, record_id, batch_id, branch_id, r.branch_name, expense_category,
       amount, currency, raised_by, approved_by, paid_by, approval_status, expense_date, ingested_at
FROM feed LEFT JOIN branch_registry r USING (branch_id) WHERE record_type = 'EXPENSE'"""

CLEANING_COUNTERS = f"""
WITH {CLEANED_ORDERS}
SELECT (SELECT count(*) FROM parsed_files) AS n_files,
       (SELECT count(*) - count(batch) FROM parsed_files) AS n_broken_files,
       (SELECT count(*) FROM feed) AS n_records, count(*) AS n_sales,
       (SELECT count(*) FROM feed WHERE record_type = 'EXPENSE') AS n_expenses,
       count(*) FILTER (order_items_typo_fixed) AS n_typo_fixed,
       count(known) - count(total_amount) AS n_algebraic, count(*) - count(known) AS n_estimated,
       count(predicted - total_amount) AS n_formula_checked,
       coalesce(avg((abs(predicted - total_amount) <= 0.01)::INT), 0) AS formula_match_rate
FROM orders"""


def _share(condition: str) -> str:
    return half_even_ratio_sql(f"count(*) FILTER ({condition})", "count(*)", 4)


CLEAN_RUN_BRANCH_QUALITY = f"""
WITH {CLEANED_ORDERS}
SELECT branch_id, branch_id IN ('BR-06', 'BR-07', 'BR-15', 'BR-16', 'BR-17') AS is_flagged_branch,
       count(*) AS n_sales_records,
       (SELECT count(*) FROM feed WHERE record_type = 'EXPENSE' AND branch_id = orders.branch_id)
           AS n_expense_records,
       {_share("total_amount IS NULL")} AS sent_total_null_rate,
       {_share("branch_name IS NULL")} AS sent_name_null_rate,
       (SELECT count(known) = 0 FROM sales)::DOUBLE AS total_amount_null_rate,
       (branch_id NOT IN (SELECT branch_id FROM branch_registry))::DOUBLE AS branch_name_null_rate,
       {_share("membership_id IS NULL")} AS membership_null_rate,
       count(*) FILTER (order_items_typo_fixed) AS n_typo_fixed,
       count(known) - count(total_amount) AS n_algebraic, count(*) - count(known) AS n_estimated
FROM orders WHERE branch_id IS NOT NULL GROUP BY branch_id"""

SALES_TO_REVIEW = f"""
WITH {LANDED_FEED}, {SALES}, {OUTLIER_FENCE},
found AS (
    SELECT *, unnest([
        if(abs(predicted - total_amount) > 0.01, 'formula_mismatch', NULL),
        CASE WHEN order_subtotal <= 0 THEN 'non_positive'
             WHEN order_subtotal > (SELECT upper FROM fence) THEN 'implausibly_large' END,
        if(transaction_status = 'COMPLETED' AND coalesce({trim_sql("order_items")}, '') = '',
           'empty_completed_order', NULL)]) AS finding
    FROM sales)
SELECT object_key, record_pos, finding, transaction_id, branch_id, order_subtotal, discount_applied,
       known AS exact_total, if(finding = 'formula_mismatch', predicted, NULL) AS predicted_total,
       if(finding IN ('non_positive', 'implausibly_large'),
          (SELECT {half_even_ratio_sql("round(upper * 1e8)", "100000000", 2)} FROM fence), NULL)
           AS upper_fence,
       finding = 'formula_mismatch'
           AND row_number() OVER (PARTITION BY finding ORDER BY object_key, record_pos) <= 10
           AS is_example
FROM found WHERE finding IS NOT NULL"""

SALES_AFTER_SCHEDULED_LOAD = f"""
WITH {CLEANED_ORDERS}, {sent_sales_cte("2026-06-17 15:51:00")}, {SALES_LOAD}, {MENU_LOAD}, {ITEMS_LOAD}
SELECT transaction_id, record_id, branch_id, transaction_status, payment_method, order_subtotal,
       {EXACT_TOTAL} AS exact_total, coalesce(n, 0) AS n_item_rows
FROM sales_after
LEFT JOIN (SELECT record_id, count(*) AS n FROM items_after GROUP BY 1) USING (record_id)"""

SCHEDULED_OVERLAPPING_RUNS = f"""
WITH {LANDED_FEED},
sent_expenses AS (SELECT *, feed_seq AS line_seq FROM feed WHERE record_type = 'EXPENSE'),
{EXPENSES_LOAD}
FROM expenses_after"""
