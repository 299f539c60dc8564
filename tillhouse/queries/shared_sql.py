"""DuckDB SQL fragments shared by multiple queries."""

from tillhouse.schemas import RECORD

_WHITESPACE = r"[\x{9}-\x{d}\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' "
        f"THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"
    )


def nan_to_null_sql(*columns: str) -> str:
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns
    )
    return f"* REPLACE ({replacements})"


def half_even_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for the ratio of two integers, rounded half-even using only integer arithmetic."""
    dividend = f"(2 * {10**scale} * ({numerator})::HUGEINT + ({denominator})::HUGEINT)"
    divisor = f"(2 * nullif({denominator}, 0)::HUGEINT)"
    tie_adjustment = f"({dividend} % (2 * {divisor}) = {divisor})::INT"
    return f"(({dividend} // {divisor} - {tie_adjustment}) / {10**scale})::DOUBLE"


def explode_entries_sql(table: str, items_expr: str) -> str:
    """Build a query that explodes the order text in ``items_expr`` into one row per entry."""
    qty_pattern = r"'(?s)^(.+)\([xX]([0-9]{1,9})\)$'"
    return f"""
    SELECT * EXCLUDE (entry, pieces),
           {trim_sql(f"coalesce(nullif(regexp_extract(entry, {qty_pattern}, 1), ''), entry)")} AS name,
           coalesce(try_cast(regexp_extract(entry, {qty_pattern}, 2) AS INT), 1) AS quantity
    FROM (
        SELECT *, unnest(pieces) AS entry, generate_subscripts(pieces, 1)::INT AS entry_pos,
               len(pieces)::INT AS n_items
        FROM (SELECT *, {split_entries_sql(items_expr)} AS pieces FROM {table}))"""


def split_entries_sql(items_expr: str) -> str:
    entries = f"list_transform(string_split(coalesce({items_expr}, ''), ','), lambda p: {trim_sql('p')})"
    return f"list_filter({entries}, lambda p: p <> '')"


FEED = f"""
feed AS (
    SELECT {nan_to_null_sql("order_subtotal", "discount_applied", "total_amount", "amount")}
    FROM raw_records)"""

_NUMBER_FIELDS = "order_subtotal discount_applied total_amount amount".split()
_RECORD_FIELDS = ", ".join(
    f"(record ->> '{name}')::{'DOUBLE' if name in _NUMBER_FIELDS else 'VARCHAR'} AS {name}"
    for name in RECORD.names
)

PARSED_FILES = """
parsed_files AS (
    SELECT object_key, last_modified, batch,
           coalesce(json_array_length(batch -> 'records'), 0)::BIGINT AS n_records
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN
                      CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS batch
        FROM batch_files))"""

# Exposes the landed records as the feed CTE, numbered in delivery order.
LANDED_FEED = f"""{PARSED_FILES},
feed AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY last_modified, object_key, record_pos) AS feed_seq,
           last_modified, object_key, record_pos, {_RECORD_FIELDS}
    FROM (
        SELECT object_key, last_modified, unnest(records) AS record,
               generate_subscripts(records, 1)::INT AS record_pos
        FROM (SELECT *, json_extract(batch, '$.records[*]') AS records FROM parsed_files)))"""

SALES = """
sales AS (
    SELECT *, order_subtotal * (1 - discount_applied) AS predicted,
           coalesce(total_amount, order_subtotal * (1 - discount_applied)) AS known
    FROM feed WHERE record_type = 'SALE')"""

FEED_SALES = f"{FEED}, {SALES}"

# Explodes the sales CTE into entries, fuzzy-matches them to the menu and builds the cleaned orders.
SPELLING = f"""
entries AS MATERIALIZED ({explode_entries_sql("sales", "order_items")}),
menu AS (
    SELECT lower({trim_sql("item_name")}) AS dish, min(menu_pos) AS menu_pos,
           (1::HUGEINT << length(dish)) - 1 AS ones
    FROM menu_list GROUP BY dish),
letters AS (
    SELECT dish, dish[place] AS letter, sum(1::HUGEINT << (place - 1)) AS places
    FROM (SELECT dish, unnest(range(1, length(dish) + 1)) AS place FROM menu) GROUP BY ALL),
names AS (SELECT lower(name) AS item_name, count(*) AS n_entries FROM entries GROUP BY ALL),
shared_letters AS (
    SELECT item_name, dish, list(places ORDER BY place) AS steps
    FROM (SELECT item_name, unnest(range(1, length(item_name) + 1)) AS place FROM names)
    JOIN letters ON item_name[place] = letter GROUP BY ALL),
scores AS (
    SELECT item_name, n_entries, dish, 200 * common / lengths AS similarity,
           {half_even_ratio_sql("200 * common", "lengths", 1)} AS score,
           row_number() OVER (PARTITION BY item_name ORDER BY similarity DESC, menu_pos) AS place
    FROM (
        SELECT *, length(item_name) + length(dish) AS lengths,
               length(dish) - bit_count(list_reduce(
                   list_prepend(ones, coalesce(steps, [])),
                   lambda v, m: ((v + (v & m)) | (v - (v & m))) & ones)) AS common
        FROM names JOIN menu ON true LEFT JOIN shared_letters USING (item_name, dish))),
dictionary AS MATERIALIZED (
    SELECT *, dish <> item_name AND similarity >= 75 AS changed,
           if(similarity >= 75, dish, item_name) AS corrected
    FROM scores WHERE place = 1),
judged AS (SELECT * FROM entries JOIN dictionary ON lower(name) = item_name),
orders AS (
    SELECT sales.*, coalesce(written, '') AS order_items_clean,
           coalesce(fixed, false) AS order_items_typo_fixed, coalesce(strange, false) AS off_menu
    FROM sales LEFT JOIN (
        SELECT feed_seq, bool_or(changed) AS fixed, bool_or(similarity < 75) AS strange,
               string_agg(corrected || if(quantity > 1, '(x' || quantity || ')', ''), ', '
                          ORDER BY entry_pos) AS written
        FROM judged GROUP BY feed_seq) USING (feed_seq))"""

OUTLIER_FENCE = """
fence AS (
    SELECT q1, q3, if(q1 = q3, greatest, q3 + 3 * (q3 - q1)) AS upper
    FROM (
        SELECT quantile_cont(order_subtotal, 0.25) AS q1, quantile_cont(order_subtotal, 0.75) AS q3,
               max(order_subtotal) AS greatest
        FROM sales))"""
