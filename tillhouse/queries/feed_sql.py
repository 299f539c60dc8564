"""DuckDB SQL equivalents of the ``feed`` queries."""

from tillhouse.queries.shared_sql import FEED

SPLIT_RECORD_TYPES = f"""
WITH {FEED},
counted AS (
    SELECT kind, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (feed_seq, kind)))
    FROM (SELECT record_type AS kind, * FROM feed WHERE record_type IN ('SALE', 'EXPENSE'))
    GROUP BY kind)
SELECT kind AS record_type, column_name, n_rows, n_filled
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (kind, n_rows)) INTO NAME column_name VALUE n_filled)
WHERE n_filled > 0"""

RECORD_KIND_SHARE = """
SELECT coalesce(batch_id, '') AS batch_id, count(*) AS n_records,
       count(*) FILTER (record_type = 'SALE') AS n_sales,
       count(*) FILTER (record_type = 'EXPENSE') AS n_expenses,
       n_records - n_sales - n_expenses AS n_other,
       n_sales / n_records AS sale_share, n_expenses / n_records AS expense_share
FROM raw_records GROUP BY 1"""

BRANCH_REPAIR = """
SELECT feed_seq, record_type, f.branch_id, r.branch_name,
       if(record_type = 'SALE', r.branch_manager, NULL) AS branch_manager,
       r.branch_id IS NOT NULL AS resolved,
       r.branch_name IS DISTINCT FROM f.branch_name AS name_changed
FROM raw_records f LEFT JOIN branch_registry r ON f.branch_id = r.branch_id
WHERE record_type IN ('SALE', 'EXPENSE')"""

UNRESOLVED_BRANCHES = """
SELECT coalesce(branch_id, '') AS branch_id, count(*) FILTER (record_type = 'SALE') AS n_sales,
       count(*) FILTER (record_type = 'EXPENSE') AS n_expenses, min(feed_seq) AS first_feed_seq
FROM raw_records ANTI JOIN branch_registry USING (branch_id)
WHERE record_type IN ('SALE', 'EXPENSE') GROUP BY 1"""
