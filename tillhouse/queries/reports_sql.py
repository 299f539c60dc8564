"""DuckDB SQL equivalents of the queries in ``reports``."""

from tillhouse.queries.shared_sql import half_even_ratio_sql


def _percent(numerator: str, denominator: str) -> str:
    return f"coalesce({half_even_ratio_sql(f'100 * ({numerator})', denominator, 1)}, 0)"


_SALES = """
sales AS (
    SELECT *, transaction_status = 'COMPLETED' AS completed,
           transaction_status = 'FAILED' AS has_failed, if(completed, total_amount, NULL) AS earned,
           if(customer_departure_time > customer_arrival_time,
              epoch_us(customer_departure_time) - epoch_us(customer_arrival_time), NULL)
               AS stay_micros,
           (SELECT sum(quantity)::BIGINT FROM wh_sale_items i WHERE i.record_id = s.record_id)
               AS units
    FROM wh_sales s JOIN wh_branches USING (branch_id))"""

# Expand each sale to one row per matching period and heading (its branch and 'All branches').
_REPORT_CTES = f"""{_SALES},
periods(period, since) AS (VALUES
    ('Today', TIMESTAMP '2026-06-17 00:00:00'), ('1W', TIMESTAMP '2026-06-10 15:00:00'),
    ('1M', TIMESTAMP '2026-05-18 15:00:00'), ('3M', TIMESTAMP '2026-03-19 15:00:00'),
    ('All', TIMESTAMP '-infinity')),
headings AS (
    SELECT period,
           unnest((SELECT coalesce(list(branch_name), []) FROM wh_branches) || ['All branches'])
               AS heading
    FROM periods),
in_period AS (FROM sales JOIN periods ON customer_arrival_time >= since),
reported AS (SELECT *, unnest([branch_name, 'All branches']) AS heading FROM in_period),
rankings AS (
    SELECT period, heading, list(short ORDER BY total DESC, branch_name) AS best,
           list(short ORDER BY total, branch_name) AS worst
    FROM (
        SELECT period, heading, branch_name, replace(branch_name, 'Brindlepot ', '') AS short,
               sum(earned) AS total
        FROM reported WHERE completed GROUP BY ALL)
    GROUP BY ALL)"""

BRANCH_REPORT = f"""
WITH {_REPORT_CTES},
payments AS (
    SELECT DISTINCT ON (period, heading) period, heading, payment_method AS usual
    FROM reported GROUP BY ALL ORDER BY count(*) DESC, payment_method),
dishes AS (
    SELECT DISTINCT ON (period, heading) period, heading, item_name
    FROM reported JOIN wh_sale_items USING (record_id) JOIN wh_menu_items USING (menu_item_id)
    GROUP BY ALL ORDER BY count(*) DESC, item_name)
SELECT period, heading AS branch_name, coalesce(sum(earned), 0) AS revenue,
       count(record_id) AS transactions, coalesce(avg(earned), 0) AS avg_order_value,
       count(*) FILTER (has_failed) AS failed,
       count(*) FILTER (total_amount_imputed) AS imputed_count,
       {_percent("imputed_count", "transactions")} AS imputed_pct,
       coalesce(min(usual), 'N/A') AS top_payment, coalesce(min(item_name), 'N/A') AS top_item
FROM headings LEFT JOIN reported USING (period, heading)
LEFT JOIN payments USING (period, heading) LEFT JOIN dishes USING (period, heading)
GROUP BY period, heading"""

REGIONAL_REPORT = f"""
WITH {_REPORT_CTES},
spending AS (
    SELECT coalesce(branch_name, 'All branches') AS heading, sum(amount) AS spent
    FROM wh_expenses JOIN wh_branches USING (branch_id) GROUP BY ROLLUP (branch_name))
SELECT period, heading AS branch_name, coalesce(sum(earned), 0) AS revenue,
       coalesce(min(spent), 0) AS expenses, count(membership_id) AS members,
       count(record_id) - members AS walk_ins,
       {_percent("members", "count(record_id)")} AS membership_pct,
       count(DISTINCT branch_id) AS branches_active, coalesce(min(best[1]), 'N/A') AS top_branch,
       coalesce(min(worst[1]), 'N/A') AS bottom_branch
FROM headings LEFT JOIN reported USING (period, heading)
LEFT JOIN rankings USING (period, heading) LEFT JOIN spending USING (heading)
GROUP BY period, heading"""

OPERATIONS_REPORT = f"""
WITH {_REPORT_CTES}
SELECT period, coalesce(sum(earned), 0) AS revenue,
       (SELECT coalesce(sum(amount), 0) FROM wh_expenses) AS expenses,
       count(record_id) AS transactions, count(DISTINCT branch_id) AS branches_active,
       {_percent("count(*) FILTER (has_failed)", "transactions")} AS failed_pct,
       coalesce({half_even_ratio_sql("sum(stay_micros)", "count(stay_micros) * 60000000", 1)}, 0)
           AS avg_dwell_minutes,
       coalesce(min(best[:5]), []) AS top_branches, coalesce(min(worst[:5]), []) AS bottom_branches
FROM periods LEFT JOIN in_period USING (period)
LEFT JOIN (FROM rankings WHERE heading = 'All branches') USING (period)
GROUP BY period"""

_SHARES = f"""
WITH {_REPORT_CTES},
counts AS (
    SELECT period, heading, {{category}}, count(*) AS n_records,
           sum(count(*)) OVER (PARTITION BY period, heading) AS n_all
    FROM reported WHERE {{counted}} GROUP BY period, heading, {{category}})
SELECT period, heading AS branch_name, {{category}}, n_records,
       {_percent("n_records", "n_all")} AS share_pct,
       row_number() OVER (PARTITION BY period, heading
                          ORDER BY n_records DESC, {{category}} NULLS FIRST) = 1 AS is_largest,
       row_number() OVER (PARTITION BY period, heading
                          ORDER BY n_records, {{category}} NULLS FIRST) = 1 AS is_smallest
FROM counts"""

PERIOD_PAYMENT_SHARES = _SHARES.format(category="payment_method", counted="true")

PERIOD_IMPUTATION_METHODS = _SHARES.format(
    category="imputation_method", counted="total_amount_imputed"
)

PERIOD_TOP_ITEMS = f"""
WITH {_REPORT_CTES}
SELECT period, heading AS branch_name, item_name, count(*) AS n_orders,
       row_number() OVER (PARTITION BY period, heading ORDER BY count(*) DESC, item_name)::INT
           AS item_rank
FROM reported JOIN wh_sale_items USING (record_id) JOIN wh_menu_items USING (menu_item_id)
GROUP BY period, heading, item_name QUALIFY item_rank <= 8"""

PERIOD_BRANCH_RANKINGS = f"""
WITH {_REPORT_CTES},
totals AS (
    SELECT period, branch_name, sum(earned) AS revenue FROM in_period WHERE completed GROUP BY ALL)
SELECT period, ranking,
       row_number() OVER (PARTITION BY period, ranking
                          ORDER BY if(ranking = 'top', -revenue, revenue), branch_name)::INT
           AS place,
       replace(branch_name, 'Brindlepot ', '') AS display_name, revenue
FROM (SELECT *, unnest(['top', 'bottom']) AS ranking FROM totals) QUALIFY place <= 5"""

ENRICHED_SALES = """
SELECT record_id, transaction_id, batch_id, branch_id, branch_name, branch_manager, region,
       membership_id, order_channel, order_source, order_subtotal, discount_applied, total_amount,
       payment_method, transaction_status, customer_arrival_time, customer_departure_time,
       ingested_at, order_items_typo_fixed, total_amount_imputed, imputation_method
FROM wh_sales JOIN wh_branches USING (branch_id)"""

ENRICHED_EXPENSES = """
SELECT record_id, batch_id, branch_id, branch_name, region,
       e.* EXCLUDE (record_id, batch_id, branch_id)
FROM wh_expenses e JOIN wh_branches USING (branch_id)"""

_SCORECARD = f"""
WITH {_SALES},
events AS (
    SELECT *, customer_arrival_time::DATE AS day FROM sales
    UNION ALL BY NAME SELECT branch_id, expense_date AS day, amount FROM wh_expenses)
SELECT {{key}}, count(record_id) AS transactions,
       coalesce(sum(earned), 0) AS revenue,
       coalesce(sum(units) FILTER (completed), 0)::BIGINT AS units_sold,
       coalesce(sum(amount), 0) AS expenses, revenue - expenses AS profit,
       avg(earned) AS avg_order_value, avg(has_failed::INT) AS failed_rate,
       count(membership_id) / nullif(transactions, 0) AS membership_rate,
       count(*) FILTER (discount_applied > 0) / nullif(transactions, 0) AS discount_rate,
       avg(stay_micros) / 6e7 AS avg_dwell_minutes
FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM events) GROUP BY {{key}}"""

BRANCH_SCORECARD = _SCORECARD.format(key="branch_id, month_start")

NETWORK_SCORECARD = _SCORECARD.format(key="month_start")

QUALITY_ISSUES_BY_BRANCH = f"""
WITH {_SALES},
issues AS (
    SELECT branch_id, order_items_typo_fixed AS typo, total_amount_imputed AS imputed,
           customer_departure_time < customer_arrival_time AS mistimed,
           completed AND units IS NULL AS itemless
    FROM sales)
SELECT branch_id, branch_name, region, count(typo) AS n_sales,
       count(*) FILTER (typo) AS n_typo_fixed, count(*) FILTER (imputed) AS n_imputed,
       count(*) FILTER (mistimed) AS n_negative_dwell,
       count(*) FILTER (itemless) AS n_without_items,
       count(*) FILTER (typo OR imputed OR mistimed OR itemless) AS n_with_issue,
       n_with_issue / nullif(n_sales, 0) AS issue_rate
FROM wh_branches LEFT JOIN issues USING (branch_id) GROUP BY 1, 2, 3"""

REVENUE_BY_BRANCH = f"""
WITH {_SALES}
SELECT branch_id, branch_name, sum(earned) AS revenue, count(*) AS n_completed,
       avg(earned) AS avg_order_value,
       row_number() OVER (ORDER BY sum(earned) DESC, branch_name)::INT AS revenue_rank
FROM sales WHERE completed GROUP BY 1, 2"""

REVENUE_BY_REGION = f"""
WITH {_SALES}
SELECT region, sum(earned) AS revenue, count(DISTINCT branch_id) AS n_branches,
       revenue / nullif(sum(sum(earned)) OVER (), 0) AS revenue_share
FROM sales WHERE completed AND region IS NOT NULL GROUP BY 1"""

REVENUE_VS_EXPENSES = f"""
WITH {_SALES}
SELECT *, revenue - expenses AS profit, sum(revenue - expenses) OVER () AS network_profit
FROM (
    SELECT branch_id, branch_name,
           (SELECT coalesce(sum(earned), 0) FROM sales WHERE branch_id = b.branch_id) AS revenue,
           (SELECT coalesce(sum(amount), 0) FROM wh_expenses WHERE branch_id = b.branch_id)
               AS expenses
    FROM wh_branches b)"""

TOP_BOTTOM_BRANCHES = f"""
SELECT ranking,
       row_number() OVER (
           PARTITION BY ranking ORDER BY if(ranking = 'top', -revenue, revenue), branch_name
       )::INT AS place, branch_id, replace(branch_name, 'Brindlepot ', '') AS display_name, revenue
FROM (SELECT *, unnest(['top', 'bottom']) AS ranking FROM ({REVENUE_BY_BRANCH}))
QUALIFY place <= 5"""

WEEKLY_REVENUE_TREND = f"""
WITH {_SALES},
weeks AS (
    SELECT date_trunc('week', customer_arrival_time)::DATE AS week_start, sum(earned) AS revenue
    FROM sales WHERE completed GROUP BY 1)
SELECT weeks.*, weeks.revenue - earlier.revenue AS revenue_change
FROM weeks LEFT JOIN weeks earlier ON earlier.week_start = weeks.week_start - 7"""

DAILY_REVENUE_BY_BRANCH = f"""
WITH {_SALES}
SELECT branch_id, customer_arrival_time::DATE AS sale_date, coalesce(sum(earned), 0) AS revenue,
       count(*) AS transactions, count(*) FILTER (has_failed) AS failed
FROM sales GROUP BY ALL"""

REVENUE_BY_PAYMENT_AND_CHANNEL = f"""
WITH {_SALES}
SELECT branch_id, dimension, category, count(*) AS n_completed, sum(earned) AS revenue,
       revenue / nullif(sum(sum(earned)) OVER (PARTITION BY branch_id, dimension), 0)
           AS revenue_share
FROM (UNPIVOT sales ON payment_method, order_channel INTO NAME dimension VALUE category)
WHERE completed GROUP BY 1, 2, 3"""

EXPENSE_BREAKDOWN = """
SELECT expense_category, count(*) AS n_expenses, sum(amount) AS expenses,
       sum(if(approval_status = 'APPROVED', amount, 0)) AS approved_amount,
       sum(if(approval_status = 'PENDING', amount, 0)) AS pending_amount,
       sum(if(approval_status = 'REJECTED', amount, 0)) AS rejected_amount,
       expenses / nullif(sum(sum(amount)) OVER (), 0) AS expense_share
FROM wh_expenses GROUP BY 1"""

IMPUTATION_CONFIDENCE = f"""
WITH {_SALES}
SELECT branch_id, date_trunc('month', customer_arrival_time)::DATE AS month_start,
       count(*) AS n_sales, count(*) FILTER (imputed) AS imputed_count,
       {_percent("imputed_count", "n_sales")} AS imputed_pct,
       count(*) FILTER (imputed AND imputation_method = 'algebraic') AS n_algebraic,
       count(*) FILTER (imputed AND imputation_method = 'regression') AS n_regression,
       count(*) FILTER (imputed AND imputation_method = 'branch_median_fallback') AS n_median,
       coalesce(sum(earned), 0) AS revenue,
       coalesce(sum(earned) FILTER (imputed), 0) AS imputed_revenue,
       {_percent("imputed_revenue * 100", "revenue * 100")} AS imputed_revenue_pct
FROM (SELECT *, total_amount_imputed AS imputed FROM sales) GROUP BY 1, 2"""

TRANSACTION_MIX = f"""
WITH counts AS (
    SELECT dimension, category, count(*) AS n_records
    FROM (
        UNPIVOT (SELECT *, if(membership_id IS NULL, 'Walk-ins', 'Members') AS customer_kind
                 FROM wh_sales)
        ON payment_method, order_channel, transaction_status, customer_kind
        INTO NAME dimension VALUE category)
    GROUP BY ALL
    UNION ALL SELECT 'expense_category', expense_category, count(*) FROM wh_expenses GROUP BY 2)
SELECT dimension, category, n_records, {_percent("n_records", "n_all")} AS share_pct,
       row_number() OVER (PARTITION BY dimension ORDER BY n_records DESC, category) = 1
           AS is_largest,
       row_number() OVER (PARTITION BY dimension ORDER BY n_records, category) = 1 AS is_smallest
FROM (SELECT *, sum(n_records) OVER (PARTITION BY dimension) AS n_all FROM counts)"""

MEMBERSHIP_AND_DISCOUNT_USAGE = """
SELECT branch_id, branch_name, count(record_id) AS transactions, count(membership_id) AS n_member,
       count(*) FILTER (discount_applied > 0) AS n_discounted,
       n_member / nullif(transactions, 0) AS membership_penetration,
       n_discounted / nullif(transactions, 0) AS discount_usage_rate
FROM wh_branches LEFT JOIN wh_sales USING (branch_id) GROUP BY 1, 2"""

DWELL_BY_BRANCH = f"""
WITH {_SALES}
SELECT branch_id, branch_name, count(*) AS n_visits,
       ((sum(stay_micros) + 300000 * n_visits) // (600000 * n_visits)) / 100 AS avg_dwell_minutes
FROM sales WHERE stay_micros > 0 GROUP BY 1, 2"""

DWELL_BY_ORDER_SIZE = f"""
WITH {_SALES}
SELECT branch_id, coalesce(units, 0) AS order_size, count(*) AS n_visits,
       avg(stay_micros) / 6e7 AS avg_dwell_minutes, avg(total_amount) AS avg_total
FROM sales WHERE stay_micros > 0 GROUP BY 1, 2"""

ITEM_ORDER_COUNTS = """
SELECT menu_item_id, item_name, count(*) AS order_count,
       row_number() OVER (ORDER BY count(*) DESC, item_name)::INT AS popularity_rank
FROM wh_sale_items SEMI JOIN wh_sales USING (record_id) JOIN wh_menu_items USING (menu_item_id)
GROUP BY 1, 2"""

TOP_ITEMS_BY_QUANTITY = """
SELECT heading AS branch_id,
       row_number() OVER (PARTITION BY heading ORDER BY sum(quantity) DESC, item_name)::INT
           AS item_rank, item_name, sum(quantity)::BIGINT AS total_quantity
FROM (
    SELECT unnest([branch_id, 'All branches']) AS heading, item_name, quantity
    FROM wh_sale_items JOIN wh_sales USING (record_id) JOIN wh_menu_items USING (menu_item_id)
    WHERE transaction_status = 'COMPLETED')
GROUP BY heading, item_name QUALIFY item_rank <= 8"""

_SPLIT_REVENUE = ", ".join(
    f"coalesce(sum(earned) FILTER ({column} = '{value}'), 0) AS {value.lower()}_revenue"
    for column, values in (
        ("payment_method", ("CASH", "POS", "TRANSFER")),
        ("order_channel", ("IN_STORE", "ONLINE", "PHONE")),
    )
    for value in values
)

PERIOD_DASHBOARD = f"""
WITH {_REPORT_CTES},
scopes AS (
    SELECT 'branch' AS scope, branch_name AS scope_name, branch_id FROM wh_branches
    UNION ALL SELECT 'region', region, branch_id FROM wh_branches WHERE region IS NOT NULL
    UNION ALL SELECT 'network', 'All branches', branch_id FROM wh_branches
    UNION ALL SELECT 'network', 'All branches', NULL),
facts AS (
    FROM in_period UNION ALL BY NAME
    SELECT period, branch_id, amount FROM wh_expenses JOIN periods ON expense_date >= since::DATE)
SELECT period, scope, scope_name, count(transaction_id) AS transactions,
       coalesce(sum(earned), 0) AS revenue, {_SPLIT_REVENUE},
       coalesce(sum(earned) FILTER (total_amount_imputed), 0) AS imputed_revenue,
       coalesce(sum(amount), 0) AS expenses, revenue - expenses AS profit,
       count(*) FILTER (discount_applied > 0) / nullif(transactions, 0) AS discount_usage_rate
FROM (SELECT *, unnest((SELECT list(period) FROM periods)) AS period FROM scopes)
LEFT JOIN facts USING (period, branch_id) GROUP BY period, scope, scope_name"""
