"""DuckDB SQL equivalents of the ``loads`` queries, excluding newly generated surrogate keys."""

from tillhouse.queries.shared_sql import (
    explode_entries_sql,
    parse_timestamp_sql,
    trim_sql,
    nan_to_null_sql,
)

_UUID = "regexp_full_match(record_id, '(?i)[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}')"
_BRANCH_EXISTS = """branch_id IN (
    SELECT branch_id FROM branch_registry UNION SELECT branch_id FROM wh_branches)"""
_IS_VALID_DATE = r"""regexp_full_match(expense_date, '\d{4}-\d\d-\d\d') AND expense_date >= '0001'
    AND try_strptime(expense_date, '%Y-%m-%d') IS NOT NULL"""
_WEEKLY_REVENUE = """
    SELECT branch_id, date_trunc('week', customer_arrival_time)::DATE AS week_start,
           sum(total_amount) AS revenue
    FROM {} WHERE transaction_status = 'COMPLETED' GROUP BY ALL"""


def _violations_sql(table: str, **rules: str) -> str:
    return " UNION ALL ".join(
        f"SELECT line_seq, '{name}' AS broken_rule FROM {table} WHERE ({predicate}) IS NOT TRUE"
        for name, predicate in rules.items()
    )


def _round_to_cents(expr: str) -> str:
    return f"round({expr}::VARCHAR::DECIMAL(38, 25), 2)::DECIMAL(10, 2)"


_SALE_RULES = _violations_sql(
    "sent_sales",
    record_id=_UUID,
    transaction_id="length(transaction_id) <= 20",
    membership_id="length(coalesce(membership_id, '')) <= 20",
    batch_id="length(batch_id) <= 60",
    branch_id=_BRANCH_EXISTS,
    order_channel="order_channel IN ('ONLINE', 'PHONE', 'IN_STORE')",
    payment_method="payment_method IN ('CASH', 'POS', 'TRANSFER')",
    transaction_status="transaction_status IN ('COMPLETED', 'FAILED')",
    order_source="order_source IN ('ONLINE', 'PHYSICAL')",
    imputation_method="""coalesce(imputation_method, 'algebraic')
        IN ('algebraic', 'regression', 'branch_median_fallback')""",
    order_subtotal="order_subtotal BETWEEN 0 AND 99999999.99",
    total_amount="total_amount BETWEEN 0 AND 99999999.99",
    discount_applied="coalesce(discount_applied, 0) BETWEEN 0 AND 1",
    customer_arrival_time=f"{parse_timestamp_sql('customer_arrival_time')} IS NOT NULL",
    customer_departure_time=f"{parse_timestamp_sql('customer_departure_time')} IS NOT NULL",
    ingested_at=f"{parse_timestamp_sql('ingested_at')} IS NOT NULL",
    record_id_reused="""NOT EXISTS (
            FROM wh_sales other WHERE other.record_id = lower(sent_sales.record_id)
                AND other.transaction_id <> sent_sales.transaction_id)
        AND NOT EXISTS (
            FROM sent_sales other WHERE lower(other.record_id) = lower(sent_sales.record_id)
                AND other.transaction_id <> sent_sales.transaction_id
                AND other.line_seq < sent_sales.line_seq)""",
)
_EXPENSE_RULES = _violations_sql(
    "sent_expenses",
    record_id=_UUID,
    batch_id="length(batch_id) <= 60",
    expense_category="length(expense_category) <= 50",
    currency="length(currency) <= 3",
    raised_by="length(raised_by) <= 100",
    approved_by="""length(approved_by) <= 100
        OR approved_by IS NULL AND approval_status IS DISTINCT FROM 'APPROVED'""",
    paid_by="length(paid_by) <= 100",
    branch_id=_BRANCH_EXISTS,
    amount="amount BETWEEN 0 AND 99999999.99",
    approval_status="approval_status IN ('APPROVED', 'PENDING', 'REJECTED')",
    expense_date=_IS_VALID_DATE,
    ingested_at=f"{parse_timestamp_sql('ingested_at')} IS NOT NULL",
)

_STAGED = f"""
sent_sales AS (
    SELECT {nan_to_null_sql("order_subtotal", "discount_applied", "total_amount")} FROM staged_sales),
sent_expenses AS (SELECT {nan_to_null_sql("amount")} FROM staged_expenses)"""

# CTEs over sent_sales: rule violations, the post-load sales table and the order entries to load.
SALES_LOAD = f"""
bad_sales AS ({_SALE_RULES}),
good_sales AS (FROM sent_sales ANTI JOIN bad_sales USING (line_seq)),
sale_versions AS (
    SELECT *, NULL::BIGINT AS line_seq FROM wh_sales
    UNION ALL
    SELECT lower(record_id), transaction_id, batch_id, branch_id, membership_id, order_channel,
           {_round_to_cents("order_subtotal")}, {_round_to_cents("discount_applied")}::DECIMAL(5, 2),
           {_round_to_cents("total_amount")}, payment_method, transaction_status, order_source,
           customer_arrival_time::TIMESTAMP, customer_departure_time::TIMESTAMP,
           ingested_at::TIMESTAMP, order_items_typo_fixed IS TRUE, total_amount_imputed IS TRUE,
           imputation_method, line_seq
    FROM good_sales),
sales_after AS MATERIALIZED (
    SELECT transaction_id, f.record_id, f.batch_id, f.branch_id, f.membership_id, f.order_channel,
           l.order_subtotal, l.discount_applied, l.total_amount, l.payment_method,
           l.transaction_status, f.order_source, f.customer_arrival_time, f.customer_departure_time,
           f.ingested_at, f.order_items_typo_fixed, l.total_amount_imputed, l.imputation_method
    FROM (SELECT DISTINCT ON (transaction_id) * FROM sale_versions ORDER BY line_seq NULLS FIRST) f
    JOIN (
        SELECT DISTINCT ON (transaction_id) * FROM sale_versions
        ORDER BY line_seq DESC NULLS LAST) l
    USING (transaction_id)),
last_entries AS (
    SELECT s.record_id, lower(name) AS dish, last(quantity ORDER BY line_seq, entry_pos) AS quantity
    FROM ({explode_entries_sql("good_sales", "order_items_clean")}) JOIN sales_after s USING (transaction_id)
    WHERE quantity > 0 GROUP BY ALL)"""

# CTEs over sent_expenses: rule violations and the post-load expense table.
EXPENSES_LOAD = f"""
bad_expenses AS ({_EXPENSE_RULES}),
expense_versions AS (
    SELECT *, NULL::BIGINT AS line_seq FROM wh_expenses
    UNION ALL
    SELECT lower(record_id), batch_id, branch_id, expense_category, {_round_to_cents("amount")}, currency,
           raised_by, approved_by, paid_by, approval_status, expense_date::DATE,
           ingested_at::TIMESTAMP, line_seq
    FROM sent_expenses ANTI JOIN bad_expenses USING (line_seq)),
expenses_after AS (
    SELECT f.* EXCLUDE line_seq REPLACE (
        l.amount AS amount, l.approved_by AS approved_by, l.paid_by AS paid_by,
        l.approval_status AS approval_status)
    FROM (SELECT DISTINCT ON (record_id) * FROM expense_versions ORDER BY line_seq NULLS FIRST) f
    JOIN (
        SELECT DISTINCT ON (record_id) * FROM expense_versions ORDER BY line_seq DESC NULLS LAST) l
    ON f.record_id = l.record_id)"""

MENU_LOAD = """
menu_after AS (
    FROM wh_menu_items
    UNION ALL
    SELECT row_number() OVER () + (SELECT coalesce(max(menu_item_id), 0) FROM wh_menu_items),
           item_name
    FROM (SELECT item_name FROM menu_list EXCEPT SELECT item_name FROM wh_menu_items))"""

# CTEs over last_entries and menu_after: the post-load sale item table.
ITEMS_LOAD = f"""
dishes AS (
    SELECT lower({trim_sql("item_name")}) AS dish, min(menu_item_id) AS menu_item_id
    FROM menu_after GROUP BY 1),
items_after AS (
    SELECT record_id, menu_item_id, coalesce(sent.quantity, kept.quantity) AS quantity,
           sales_item_id IS NULL AS is_new
    FROM wh_sale_items kept
    FULL JOIN (FROM last_entries JOIN dishes USING (dish)) sent USING (record_id, menu_item_id))"""

_WHOLE_LOAD = f"""{_STAGED}, {SALES_LOAD}, {EXPENSES_LOAD}, {MENU_LOAD}, {ITEMS_LOAD},
branches_after AS (SELECT branch_id FROM wh_branches UNION SELECT branch_id FROM branch_registry)"""

SALES_RULE_VIOLATIONS = f"WITH {_STAGED} {_SALE_RULES}"

EXPENSE_RULE_VIOLATIONS = f"WITH {_STAGED} {_EXPENSE_RULES}"

KEY_CONFLICTS = """
SELECT key_name, key_value, count(*) FILTER (incoming) AS n_incoming,
       count(*) FILTER (NOT incoming) AS n_stored
FROM (
    SELECT 'sale_transaction_id', transaction_id, true FROM staged_sales
    UNION ALL SELECT 'sale_transaction_id', transaction_id, false FROM wh_sales
    UNION ALL SELECT 'sale_record_id', lower(record_id), true FROM staged_sales
    UNION ALL SELECT 'sale_record_id', record_id, false FROM wh_sales
    UNION ALL SELECT 'expense_record_id', lower(record_id), true FROM staged_expenses
    UNION ALL SELECT 'expense_record_id', record_id, false FROM wh_expenses
    UNION ALL SELECT 'branch_id', branch_id, true FROM branch_registry
    UNION ALL SELECT 'branch_id', branch_id, false FROM wh_branches
    UNION ALL SELECT 'branch_name', branch_name, true FROM branch_registry
    UNION ALL SELECT 'branch_name', branch_name, false FROM wh_branches
    UNION ALL SELECT 'item_name', item_name, true FROM menu_list
    UNION ALL SELECT 'item_name', item_name, false FROM wh_menu_items
) keyed(key_name, key_value, incoming)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_incoming >= 1 AND count(*) >= 2"""

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, count(*) AS n_rows,
           count(*) - count({key}) AS n_null, count({key}) FILTER (lost) AS n_orphans,
           count(DISTINCT {key}) FILTER (lost) AS n_missing_keys
    FROM (SELECT {key}, {key} NOT IN (SELECT {key} FROM {parent}) AS lost FROM {child})"""
    for child, key, parent in (
        ("staged_sales", "branch_id", "wh_branches"),
        ("staged_expenses", "branch_id", "wh_branches"),
        ("wh_sales", "branch_id", "wh_branches"),
        ("wh_expenses", "branch_id", "wh_branches"),
        ("wh_sale_items", "record_id", "wh_sales"),
        ("wh_sale_items", "menu_item_id", "wh_menu_items"),
    )
)

UNMATCHED_ORDER_ITEMS = f"""
SELECT lower(name) AS item_name, count(*) AS n_entries, count(DISTINCT line_seq) AS n_rows,
       sum(quantity)::BIGINT AS total_quantity
FROM ({explode_entries_sql("staged_sales", "order_items_clean")})
WHERE lower(name) NOT IN (SELECT lower({trim_sql("item_name")}) FROM wh_menu_items) GROUP BY 1"""

UPSERT_BRANCHES = """
WITH sent AS (
    SELECT r.*, coalesce(region, 'Other') AS region
    FROM branch_registry r LEFT JOIN state_regions s ON r.state = s.state)
SELECT *, CASE WHEN branch_id NOT IN (SELECT branch_id FROM wh_branches) THEN 'inserted'
               WHEN branch_id IN (SELECT branch_id FROM (FROM sent EXCEPT FROM wh_branches))
               THEN 'updated' ELSE 'unchanged' END AS load_action
FROM sent
UNION ALL SELECT *, 'unchanged' FROM wh_branches ANTI JOIN sent USING (branch_id)"""

MENU_AFTER_INSERT = """
SELECT item_name, menu_item_id AS stored_id, menu_item_id IS NULL AS is_new
FROM wh_menu_items FULL JOIN (SELECT DISTINCT item_name FROM menu_list) USING (item_name)"""

UPSERT_SALES = f"WITH {_STAGED}, {SALES_LOAD} FROM sales_after"

ITEMS_AFTER_UPSERT = f"""
WITH {_STAGED}, {SALES_LOAD}, menu_after AS (FROM wh_menu_items), {ITEMS_LOAD} FROM items_after"""

UPSERT_EXPENSES = f"WITH {_STAGED}, {EXPENSES_LOAD} FROM expenses_after"

LOAD_AND_REFRESH_REVENUE = f"""
WITH {_STAGED}, {SALES_LOAD}
SELECT branch_id, week_start, coalesce(old.revenue, 0) AS revenue_before,
       coalesce(new.revenue, 0) AS revenue_after, revenue_after - revenue_before AS revenue_change
FROM ({_WEEKLY_REVENUE.format("wh_sales")}) old
FULL JOIN ({_WEEKLY_REVENUE.format("sales_after")}) new USING (branch_id, week_start)
WHERE revenue_change <> 0"""

DELETE_SALES_CASCADE = """
SELECT branch_id, count(DISTINCT record_id) FILTER (gone) AS sales_deleted,
       count(quantity) FILTER (gone) AS items_deleted,
       count(DISTINCT record_id) FILTER (NOT gone) AS sales_left,
       count(quantity) FILTER (NOT gone) AS items_left,
       coalesce(sum(quantity) FILTER (NOT gone), 0)::BIGINT AS quantity_left
FROM (
    SELECT *, transaction_status = 'FAILED' AND customer_arrival_time < '2026-04-01' AS gone
    FROM wh_sales LEFT JOIN wh_sale_items USING (record_id))
GROUP BY 1"""

WAREHOUSE_LOAD = f"""
WITH {_WHOLE_LOAD}
SELECT 'wh_branches' AS table_name, (SELECT count(*) FROM wh_branches) AS rows_before,
       count(*) AS rows_after, 0::BIGINT AS rows_quarantined, 0::DECIMAL(20, 2) AS control_total
FROM branches_after
UNION ALL
SELECT 'wh_menu_items', (SELECT count(*) FROM wh_menu_items), count(*), 0, 0 FROM menu_after
UNION ALL
SELECT 'wh_sales', (SELECT count(*) FROM wh_sales), count(*),
       (SELECT count(DISTINCT line_seq) FROM bad_sales), coalesce(sum(total_amount), 0)
FROM sales_after
UNION ALL
SELECT 'wh_sale_items', (SELECT count(*) FROM wh_sale_items), count(*), 0,
       coalesce(sum(quantity), 0)::DECIMAL(20, 2)
FROM items_after
UNION ALL
SELECT 'wh_expenses', (SELECT count(*) FROM wh_expenses), count(*),
       (SELECT count(DISTINCT line_seq) FROM bad_expenses), coalesce(sum(amount), 0)
FROM expenses_after"""

WAREHOUSE_LOAD_STRICT = f"""
WITH {_STAGED}, {SALES_LOAD}, {EXPENSES_LOAD},
lines AS (
    SELECT true AS sale, coalesce(batch_id, '') AS batch_id, line_seq, transaction_id AS id,
           line_seq IN (SELECT line_seq FROM bad_sales) AS bad,
           transaction_id IN (SELECT transaction_id FROM wh_sales) AS held
    FROM sent_sales
    UNION ALL
    SELECT false, coalesce(batch_id, ''), line_seq, lower(record_id),
           line_seq IN (SELECT line_seq FROM bad_expenses),
           lower(record_id) IN (SELECT record_id FROM wh_expenses)
    FROM sent_expenses),
judged AS (SELECT *, bool_or(bad) OVER (PARTITION BY batch_id) AS refused FROM lines),
marked AS (
    SELECT *, NOT (refused OR held)
              AND row_number() OVER (PARTITION BY sale, id, refused ORDER BY line_seq) = 1 AS adds
    FROM judged)
SELECT batch_id, count(*) FILTER (sale) AS n_sales, count(*) FILTER (NOT sale) AS n_expenses,
       count(*) FILTER (bad) AS n_bad_rows, n_bad_rows = 0 AS committed,
       count(*) FILTER (adds AND sale) AS n_new_sales,
       count(*) FILTER (adds AND NOT sale) AS n_new_expenses
FROM marked GROUP BY 1"""

WAREHOUSE_LOAD_RESTART = f"""
WITH {_WHOLE_LOAD}
SELECT 'stopped' AS stage,
       (SELECT count(*) FROM wh_branches) AS n_branches,
       (SELECT count(*) FROM wh_menu_items) AS n_menu_items,
       (SELECT count(*) FROM wh_sales) AS n_sales,
       (SELECT count(*) FROM wh_sale_items) AS n_sale_items,
       (SELECT count(*) FROM wh_expenses) AS n_expenses,
       (SELECT coalesce(sum(total_amount), 0) FROM wh_sales) AS sales_total,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM wh_sale_items) AS item_quantity,
       (SELECT coalesce(sum(amount), 0) FROM wh_expenses) AS expense_total
UNION ALL
SELECT unnest(['restarted', 'replayed']),
       (SELECT count(*) FROM branches_after), (SELECT count(*) FROM menu_after),
       (SELECT count(*) FROM sales_after), (SELECT count(*) FROM items_after),
       (SELECT count(*) FROM expenses_after),
       (SELECT coalesce(sum(total_amount), 0) FROM sales_after),
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM items_after),
       (SELECT coalesce(sum(amount), 0) FROM expenses_after)"""

RULE_VIOLATION_COUNTS = f"""
SELECT table_name, broken_rule, count(*) AS n_rows
FROM (
    SELECT 'staged_sales' AS table_name, * FROM ({SALES_RULE_VIOLATIONS})
    UNION ALL SELECT 'staged_expenses', * FROM ({EXPENSE_RULE_VIOLATIONS})
    UNION ALL SELECT 'menu_list', NULL, 'item_name' FROM menu_list WHERE length(item_name) > 100
    UNION ALL SELECT 'branch_registry', NULL, name
        FROM (UNPIVOT branch_registry ON COLUMNS(* EXCLUDE address))
        WHERE length(value) > if(name = 'branch_id', 10, 100))
GROUP BY ALL"""


def _retry(mode: str) -> str:
    """Build SQL for a load and a retry, where the load's results shadow the warehouse tables."""
    quarantine_key = (
        "sale || ' ' || line_seq" if mode == "rows" else "coalesce(batch_id, '')"
    )
    sales_projection = nan_to_null_sql(
        "order_subtotal", "discount_applied", "total_amount"
    )

    def apply_fixes_sql(staged_table: str, fixes_table: str, type_filter: str) -> str:
        return f"""(
            SELECT DISTINCT ON (line_seq) * EXCLUDE fix_seq
            FROM (FROM {staged_table} UNION ALL BY NAME
                  FROM {fixes_table} WHERE line_seq IN (SELECT line_seq FROM held WHERE {type_filter}))
            ORDER BY fix_seq DESC NULLS LAST)"""

    def build_load_sql(
        result_query: str,
        sales: str,
        expenses: str,
        lines: str,
        warehouse_ctes: str = "",
    ) -> str:
        return f"""MATERIALIZED (
            WITH {warehouse_ctes}
            sent_sales AS (FROM {sales} SEMI JOIN (FROM {lines} WHERE sale) USING (line_seq)),
            sent_expenses AS (
                FROM {expenses} SEMI JOIN (FROM {lines} WHERE NOT sale) USING (line_seq)),
            {SALES_LOAD}, {EXPENSES_LOAD}, {ITEMS_LOAD}
            {result_query})"""

    invalid_rows_query = """SELECT true AS sale, line_seq FROM bad_sales
             UNION SELECT false, line_seq FROM bad_expenses"""
    initial_inputs = "given_sales", "given_expenses"
    retry_inputs = "mended_sales", "mended_expenses"
    post_load_ctes = """wh_sales AS (FROM first_sales), wh_sale_items AS (FROM first_items),
                 wh_expenses AS (FROM first_expenses),"""
    schema_aligned_sales = (
        "FROM (FROM wh_sales LIMIT 0) UNION ALL BY NAME FROM sales_after"
    )
    return f"""(
    WITH {MENU_LOAD.replace(" AS (", " AS MATERIALIZED (", 1)},
    given_sales AS (SELECT {sales_projection} FROM staged_sales),
    given_expenses AS (SELECT {nan_to_null_sql("amount")} FROM staged_expenses),
    lines AS MATERIALIZED (
        SELECT sale, line_seq, id, {quarantine_key} AS unit
        FROM (SELECT true AS sale, line_seq, batch_id, transaction_id AS id FROM staged_sales
              UNION ALL SELECT false, line_seq, batch_id, lower(record_id) FROM staged_expenses)),
    first_bad AS {build_load_sql(invalid_rows_query, *initial_inputs, "lines")},
    held AS (FROM lines WHERE unit IN (SELECT unit FROM lines NATURAL JOIN first_bad)),
    applied AS (FROM lines EXCEPT FROM held),
    first_sales AS {build_load_sql(schema_aligned_sales, *initial_inputs, "applied")},
    first_items AS {build_load_sql("SELECT *, 0 AS sales_item_id FROM items_after", *initial_inputs, "applied")},
    first_expenses AS {build_load_sql("FROM expenses_after", *initial_inputs, "applied")},
    mended_sales AS (SELECT {sales_projection} FROM {apply_fixes_sql("staged_sales", "sale_fixes", "sale")}),
    mended_expenses AS (
        SELECT {nan_to_null_sql("amount")}
        FROM {apply_fixes_sql("staged_expenses", "expense_fixes", "NOT sale")}),
    second_bad AS {build_load_sql(invalid_rows_query, *retry_inputs, "lines", post_load_ctes)},
    outcomes AS MATERIALIZED (
        SELECT sale, line_seq, keys.id,
               CASE WHEN unit IN (SELECT unit FROM held NATURAL JOIN second_bad) THEN 'refused'
                    WHEN line_seq < latest THEN 'superseded' ELSE 'loaded' END AS outcome
        FROM held JOIN (
            SELECT true AS sale, line_seq, transaction_id AS id FROM mended_sales
            UNION ALL SELECT false, line_seq, lower(record_id) FROM mended_expenses
        ) keys USING (sale, line_seq)
        LEFT JOIN (SELECT sale AS kind, id, max(line_seq) AS latest FROM applied GROUP BY ALL) a
            ON kind = sale AND a.id = keys.id),
    released AS (FROM outcomes WHERE outcome = 'loaded'),
    last_sales AS {build_load_sql("FROM sales_after", *retry_inputs, "released", post_load_ctes)},
    last_items AS {build_load_sql("FROM items_after", *retry_inputs, "released", post_load_ctes)},
    last_expenses AS {build_load_sql("FROM expenses_after", *retry_inputs, "released", post_load_ctes)}
    SELECT '{mode}' AS load_mode, if(sale, 'SALE', 'EXPENSE') AS record_type, line_seq, outcome,
           stored_batch_id, stored_amount, stored_status, stored_quantity
    FROM outcomes LEFT JOIN (
        SELECT true, transaction_id, batch_id, total_amount, transaction_status,
               (SELECT sum(quantity)::BIGINT FROM last_items i WHERE i.record_id = s.record_id)
        FROM last_sales s
        UNION ALL
        SELECT false, record_id, batch_id, amount, approval_status, NULL FROM last_expenses
    ) kept(sale, id, stored_batch_id, stored_amount, stored_status, stored_quantity)
    USING (sale, id))"""


QUARANTINE_RETRY = f"{_retry('rows')} UNION ALL {_retry('batches')}"
