"""DuckDB SQL equivalents of the ``totals`` queries, excluding model-dependent columns."""

from tillhouse.queries.shared_sql import FEED_SALES, split_entries_sql, nan_to_null_sql

FORMULA_VALIDATION = f"""
WITH {FEED_SALES}
SELECT count(predicted - total_amount) AS n_checked,
       count(*) FILTER (abs(predicted - total_amount) <= 0.01) AS n_match,
       if(n_checked = 0, 0, n_match / n_checked) AS match_rate
FROM sales"""

FORMULA_MISMATCHES = f"""
WITH {FEED_SALES}
SELECT feed_seq, transaction_id, order_subtotal, discount_applied, total_amount,
       predicted AS predicted_total, row_number() OVER (ORDER BY feed_seq) <= 10 AS is_example
FROM sales WHERE abs(predicted - total_amount) > 0.01"""

DISCOUNT_FORMULA_CONTROL = f"""
WITH {FEED_SALES}
SELECT coalesce(branch_id, '') AS branch_id, count(*) AS n_discounted,
       count(*) FILTER (as_rate) AS n_fit_rate, count(*) FILTER (as_amount) AS n_fit_subtraction,
       count(*) FILTER (NOT (as_rate OR as_amount)) AS n_fit_neither
FROM (
    SELECT branch_id, abs(predicted - total_amount) <= 0.01 AS as_rate,
           abs(order_subtotal - discount_applied - total_amount) <= 0.01 AS as_amount
    FROM sales WHERE discount_applied > 0)
WHERE as_rate IS NOT NULL GROUP BY 1"""

DISCOUNTED_SALE_READINGS = f"""
WITH {FEED_SALES}
SELECT feed_seq, transaction_id, order_subtotal, discount_applied, total_amount,
       predicted AS total_as_rate, order_subtotal - discount_applied AS total_as_subtraction
FROM sales WHERE discount_applied > 0 AND predicted + total_amount IS NOT NULL"""

IMPLAUSIBLE_IMPUTATIONS = f"""
WITH {FEED_SALES},
medians AS (
    SELECT branch_id, median(known) AS of_known, median(total_amount) AS of_recorded
    FROM sales GROUP BY ALL),
filled AS (
    SELECT feed_seq, branch_id, order_subtotal,
           coalesce(known, of_known, (SELECT median(known) FROM sales)) AS total_amount,
           if(known IS NULL, 'branch_median_fallback', 'algebraic') AS imputation_method,
           coalesce(of_recorded, (SELECT median(total_amount) FROM sales)) AS usual
    FROM sales LEFT JOIN medians USING (branch_id) WHERE sales.total_amount IS NULL)
SELECT * EXCLUDE usual FROM filled
WHERE total_amount < 0 OR total_amount > order_subtotal + 0.01
    OR order_subtotal IS NULL AND (total_amount > 3 * usual OR total_amount < usual / 3)"""

MONEY_FIELD_RECOVERY = f"""
WITH {FEED_SALES}
SELECT feed_seq, 'total_amount' AS missing_field, predicted AS recovered_value
FROM sales WHERE total_amount IS NULL AND predicted IS NOT NULL
UNION ALL
SELECT feed_seq, 'order_subtotal', total_amount / nullif(1 - discount_applied, 0)
FROM sales WHERE order_subtotal IS NULL AND total_amount + discount_applied IS NOT NULL
UNION ALL
SELECT feed_seq, 'discount_applied', 1 - total_amount / nullif(order_subtotal, 0)
FROM sales WHERE discount_applied IS NULL AND total_amount + order_subtotal IS NOT NULL"""

ALGEBRAIC_IMPUTATION = f"""
WITH {FEED_SALES}
SELECT feed_seq, transaction_id, known AS total_amount,
       known IS DISTINCT FROM sales.total_amount AS total_amount_imputed,
       if(total_amount_imputed, 'algebraic', NULL) AS imputation_method
FROM sales"""

MEDIAN_IMPUTATION = f"""
WITH {FEED_SALES}
SELECT feed_seq, branch_id, coalesce(own, (SELECT median(known) FROM sales)) AS total_amount,
       if(own IS NULL, 'network', 'branch') AS median_source,
       'branch_median_fallback' AS imputation_method
FROM sales
LEFT JOIN (SELECT branch_id, median(known) AS own FROM sales GROUP BY 1) USING (branch_id)
WHERE known IS NULL"""

IMPUTED_SANITY_FLAGS = f"""
WITH staged AS (SELECT {nan_to_null_sql("order_subtotal", "total_amount")} FROM staged_sales),
recorded AS (SELECT * FROM staged WHERE total_amount_imputed IS NOT TRUE),
medians AS (SELECT branch_id, median(total_amount) AS own FROM recorded GROUP BY 1)
SELECT *, coalesce(
           total_amount < 0 OR total_amount > order_subtotal + 0.01
           OR order_subtotal IS NULL
              AND (total_amount > 3 * reference_median OR total_amount < reference_median / 3),
           false) AS imputation_flagged_implausible
FROM (
    SELECT line_seq, order_subtotal, total_amount,
           coalesce(own, (SELECT median(total_amount) FROM recorded)) AS reference_median
    FROM staged LEFT JOIN medians USING (branch_id) WHERE total_amount_imputed)"""

ALL_STATUS_AMOUNT_BY_BRANCH = f"""
WITH {FEED_SALES}
SELECT branch_id, coalesce(sum(known), 0) AS amount_all_statuses,
       coalesce(sum(known) FILTER (transaction_status = 'COMPLETED'), 0) AS revenue,
       coalesce(sum(known) FILTER (transaction_status = 'FAILED'), 0) AS failed_amount,
       count(*) - count(known) AS n_without_total
FROM sales WHERE branch_id IS NOT NULL GROUP BY 1"""

SALES_TO_ESTIMATE = f"""
WITH {FEED_SALES}
SELECT feed_seq, branch_id, order_channel, payment_method,
       len({split_entries_sql("order_items")})::INT AS n_items
FROM sales WHERE known IS NULL"""

MEDIAN_HOLDOUT_ERROR = f"""
WITH {FEED_SALES},
usable AS (
    SELECT * FROM sales
    WHERE known IS NOT NULL AND branch_id || order_channel || payment_method IS NOT NULL),
training AS (SELECT * FROM usable WHERE feed_seq % 5 <> 0),
medians AS (SELECT branch_id, median(known) AS own FROM training GROUP BY 1)
SELECT (SELECT count(*) FROM training) AS n_train, count(*) AS n_test,
       avg(abs(known - coalesce(own, (SELECT median(known) FROM training)))) AS median_mae
FROM usable LEFT JOIN medians USING (branch_id) WHERE feed_seq % 5 = 0"""
