"""DuckDB SQL equivalents of the ``files`` queries."""

from tillhouse.queries.shared_sql import LANDED_FEED, PARSED_FILES, parse_timestamp_sql
from tillhouse.schemas import DOUBLE, STAGED_SALES, STRING

_PARTITION_DATE = r"""try_strptime(
    regexp_extract(object_key, '^year=\d{4}/month=\d\d/day=\d\d/'),
    'year=%Y/month=%m/day=%d/')::DATE"""
_FILENAME_TIMESTAMP = r"""try_strptime(
    regexp_extract(object_key, '(\d{8}T\d{6})Z\.json$', 1), '%Y%m%dT%H%M%S')"""
_CSV_ROUND_TRIP_TEMPLATES = {
    STRING: "nullif({0}, '') AS {0}",
    DOUBLE: "if(isnan({0}), NULL, {0}) AS {0}",
}
_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    _CSV_ROUND_TRIP_TEMPLATES.get(field.dataType, "{0}").format(field.name)
    for field in STAGED_SALES
)

BATCH_RECORDS_FLATTENED = f"""
WITH {LANDED_FEED} SELECT * EXCLUDE (feed_seq, last_modified) FROM feed"""

RECENT_BATCH_DISCOVERY = f"""
WITH {PARSED_FILES}
SELECT object_key, {_PARTITION_DATE} AS folder_day, last_modified, n_records
FROM parsed_files
WHERE folder_day BETWEEN '2026-06-23' AND '2026-06-24' AND last_modified >= '2026-06-23 18:00:00'"""

BATCH_PROVENANCE = f"""
WITH {PARSED_FILES}
SELECT object_key, {_PARTITION_DATE} AS folder_day, {_FILENAME_TIMESTAMP} AS named_at, last_modified,
       coalesce(last_modified::DATE > folder_day, false) AS landed_late,
       CASE WHEN batch IS NULL THEN 'broken' WHEN n_records = 0 THEN 'empty' ELSE 'ok' END
           AS file_status,
       batch ->> 'batch_id' AS batch_id, n_records, TIMESTAMP '2026-06-24 18:00:00' AS pulled_at
FROM parsed_files"""

RAW_FEED_REPORT = f"""
WITH {LANDED_FEED},
named AS (
    SELECT r.branch_name AS name, record_type = 'SALE' AS sale, transaction_status, amount,
           if(sale AND transaction_status = 'COMPLETED', total_amount, NULL) AS earned
    FROM feed LEFT JOIN branch_registry r USING (branch_id)
    WHERE record_type IN ('SALE', 'EXPENSE'))
SELECT coalesce(name, 'All branches') AS branch_name, count(*) FILTER (sale) AS transactions,
       count(*) FILTER (sale AND transaction_status = 'FAILED') AS failed,
       coalesce(sum(earned), 0) AS revenue, coalesce(avg(earned), 0) AS avg_order_value,
       coalesce(sum(amount) FILTER (NOT sale), 0) AS expenses
FROM named GROUP BY ROLLUP (name) HAVING name IS NOT NULL OR grouping(name) = 1"""

REGISTRY_REGIONS = """
SELECT r.*, coalesce(s.region, 'Other') AS region, s.region IS NOT NULL AS state_mapped,
       count(*) OVER (PARTITION BY coalesce(s.region, 'Other')) AS region_branches
FROM branch_registry r LEFT JOIN state_regions s ON r.state = s.state"""

CLEANED_CSV_APPEND = (
    f"SELECT {_CSV_ROUND_TRIP_COLUMNS}, 2::BIGINT AS copies FROM staged_sales"
)

PROCESSED_JSON_EXPORT = f"""
SELECT record_type, coalesce(strftime(moment, '%Y-%m-%d'), 'unknown') AS run_day,
       count(*) AS n_records, count(DISTINCT batch_id) AS n_batches,
       min(moment) AS window_start, max(moment) AS window_end,
       coalesce(sum(money) FILTER (NOT isnan(money)), 0) AS amount_sum
FROM (
    SELECT *, {parse_timestamp_sql("ingested_at")} AS moment FROM (
        SELECT 'SALE' AS record_type, batch_id, ingested_at, total_amount AS money FROM staged_sales
        UNION ALL SELECT 'EXPENSE', batch_id, ingested_at, amount FROM staged_expenses))
GROUP BY ALL"""
