"""DuckDB SQL equivalents of the ``orders`` queries."""

from tillhouse.queries.shared_sql import (
    FEED_SALES,
    SPELLING,
    explode_entries_sql,
    trim_sql,
)

_SPELLING_CTES = f"WITH {FEED_SALES}, {SPELLING}"
_RAW_ITEM_NAME = trim_sql(r"regexp_replace(piece, '\(x[0-9]+\)$', '')")

ORDER_ENTRIES_PARSED = f"""
WITH {FEED_SALES}
SELECT feed_seq, entry_pos, name AS item_name, quantity, n_items
FROM ({explode_entries_sql("sales", "order_items")})"""

MENU_CANDIDATE_SCORES = f"""{_SPELLING_CTES}
SELECT item_name, dish AS menu_item, score, place::INT AS candidate_rank
FROM scores WHERE item_name NOT IN (SELECT dish FROM menu)"""

ITEM_NAME_CORRECTIONS = f"""{_SPELLING_CTES}
SELECT item_name, n_entries, dish AS best_match, score AS match_score, changed,
       corrected AS corrected_name, corrected IN (SELECT dish FROM menu) AS on_menu
FROM dictionary"""

ORDER_ITEMS_CLEANED = f"""{_SPELLING_CTES}
SELECT feed_seq, order_items_clean, order_items_typo_fixed FROM orders"""

CORRECTED_ORDERS = f"""{_SPELLING_CTES}
SELECT feed_seq, transaction_id, order_items, order_items_clean
FROM orders WHERE order_items_typo_fixed"""

ITEM_CORRECTION_AUDIT = f"""{_SPELLING_CTES}
SELECT feed_seq, entry_pos, transaction_id, name AS original, corrected, changed,
       score AS match_score
FROM judged WHERE item_name <> dish"""

TYPO_RATE_BY_BATCH = f"""{_SPELLING_CTES}
SELECT coalesce(batch_id, '') AS batch_id, count(*) AS n_orders,
       count(*) FILTER (order_items_typo_fixed) AS n_typo_fixed,
       count(*) FILTER (off_menu) AS n_off_menu, n_typo_fixed / n_orders AS typo_rate
FROM orders GROUP BY 1"""

TYPO_CUTOFF_SWEEP = f"""{_SPELLING_CTES}
SELECT cutoff, count(*) FILTER (similarity >= cutoff) AS entries_corrected,
       count(*) FILTER (similarity < cutoff) AS entries_left,
       count(DISTINCT item_name) FILTER (similarity >= cutoff) AS names_corrected,
       count(DISTINCT item_name) FILTER (similarity < cutoff) AS names_left,
       count(DISTINCT feed_seq) FILTER (similarity >= cutoff) AS orders_fixed
FROM (VALUES (60), (75), (85)) cutoffs(cutoff) LEFT JOIN judged ON item_name <> dish
GROUP BY cutoff"""

TOP_ORDERED_ITEMS = f"""{_SPELLING_CTES},
pieces AS (
    SELECT 'raw' AS basis, unnest(string_split(order_items, ', ')) AS piece FROM orders
    UNION ALL SELECT 'clean', unnest(string_split(order_items_clean, ', ')) FROM orders),
counts AS (SELECT basis, {_RAW_ITEM_NAME} AS item_name, count(*) AS n_entries FROM pieces GROUP BY ALL)
SELECT basis, row_number() OVER (PARTITION BY basis ORDER BY n_entries DESC, item_name)::INT
           AS item_rank, item_name, n_entries
FROM counts WHERE item_name <> '' QUALIFY item_rank <= 8"""
