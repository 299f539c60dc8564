"""Write operations on individual warehouse tables. Each modifies a draft; the caller publishes."""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse import schemas
from tillhouse.operators import rules
from tillhouse.operators.branches import with_regions
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.orders import match_dishes, explode_order_entries
from tillhouse.operators.rules import Validation
from tillhouse.operators.upsert import (
    highest_id,
    overwrite_by_key,
    upsert,
    with_new_ids,
)
from tillhouse.plans import weekly_revenue
from tillhouse.plans.quarantine import (
    EXPENSES_LEDGER,
    SALES_LEDGER,
    get_load_order_columns,
    record_applied_rows,
    set_aside,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Draft, RewriteResult, Snapshot, TableStore
from tillhouse.sources.tables import DataFolder, TableProvider

log = logging.getLogger(__name__)

# Columns that a re-sent record may update. All other columns keep their original values.
SALE_UPDATE_COLUMNS = (
    "order_subtotal",
    "discount_applied",
    "total_amount",
    "payment_method",
    "transaction_status",
    "total_amount_imputed",
    "imputation_method",
)
EXPENSE_UPDATE_COLUMNS = ("amount", "approved_by", "paid_by", "approval_status")

# Optional table of record ids that sales arrived with but were not stored under. Once it exists
# in a warehouse, every load appends to it.
UNSTORED_RECORD_IDS_TABLE = "unstored_record_ids"
MAX_LOGGED_ITEMS = 10

_ITEM_KEY = ["record_id", "menu_item_id"]
# High-water mark published with the warehouse, so loads need not scan the items table for it.
_MAX_ITEM_ID_KEY = "highest_sales_item_id"


def import_warehouse(
    store: TableStore,
    source: DataFolder,
    names: Iterable[str] = tuple(schemas.WAREHOUSE_TABLES),
) -> Snapshot:
    """Initialize a warehouse as a shallow clone. Source files are shared and never modified."""
    draft = store.draft()
    for name in names:
        if name in draft:
            raise FileExistsError(f"{store.root} already has the table {name}")
        draft.adopt(name, schemas.WAREHOUSE_TABLES[name], source.path(name))
    return draft.publish()


def merge_branches(draft: Draft, registry: DataFrame, state_regions: DataFrame) -> int:
    """Upsert branches from the registry and return the number inserted or updated."""
    incoming = with_regions(registry, state_regions)
    merged = overwrite_by_key(draft["wh_branches"], incoming, "branch_id")
    n_changed = merged.filter(col("load_action") != "unchanged").count()
    if n_changed:
        draft.replace("wh_branches", merged.drop("load_action"))
    return n_changed


def insert_dishes(draft: Draft, menu_list: DataFrame) -> int:
    """Insert new menu items without normalizing their names, and return the number inserted."""
    existing = draft["wh_menu_items"]
    new_items = (
        menu_list.select("item_name").dropna().subtract(existing.select("item_name"))
    )
    n_inserted = new_items.count()
    if n_inserted:
        max_id = highest_id(existing, "menu_item_id")
        items_with_ids = with_new_ids(new_items, "menu_item_id", ["item_name"], max_id)
        draft.append("wh_menu_items", items_with_ids.select(existing.columns))
    return n_inserted


@dataclass(frozen=True)
class LoadCounts:
    """Counts of incoming rows loaded into a table and quarantined."""

    loaded: int
    quarantined: int = 0


@dataclass(frozen=True)
class Screened:
    """A load's incoming rows, their valid and rejected subsets, and the quarantine table name.

    ``related`` holds the existing sales that share an id with an incoming row, if known.
    """

    sent: DataFrame
    valid: DataFrame
    refused: DataFrame | None
    quarantine: str
    related: DataFrame | None = None

    @classmethod
    def row_by_row(
        cls,
        validation: Validation,
        quarantine_table: str,
        related: DataFrame | None = None,
    ) -> "Screened":
        """Reject only the individual rows that fail validation."""
        result = validation.computed()
        return cls(
            result.rows, result.valid, result.quarantined, quarantine_table, related
        )


def find_related_sales(draft: Draft, id_mappings: DataFrame) -> DataFrame:
    """Return ids and file names of existing sales with a record or transaction id in the mappings.

    This is a load's only full scan of the sales table; validation and the merge share the result.
    """
    exploded_id = explode(array(*rules.ID_MAPPING_SCHEMA.names)).alias("id")
    existing = draft.with_file_names("wh_sales").select(
        *rules.ID_MAPPING_SCHEMA.names, "_file", exploded_id
    )
    related = KeySet.of(id_mappings.select(exploded_id)).matching(existing)
    return materialize(related.drop("id"), "related")


def check_sales(
    warehouse: TableProvider, sales: DataFrame, registry: DataFrame
) -> Validation:
    """Validate sales against the warehouse as if the registry's branches were already merged."""
    branches = rules.get_known_branch_ids(registry, warehouse["wh_branches"])
    existing_mappings = _get_existing_id_mappings(warehouse, warehouse["wh_sales"])
    return rules.validate_sales(
        sales, existing_mappings, branches, get_load_order_columns(sales)
    )


def check_expenses(
    warehouse: TableProvider, expenses: DataFrame, registry: DataFrame
) -> Validation:
    """Validate expenses against the warehouse as if the registry's branches were already merged."""
    return rules.validate_expenses(
        expenses, rules.get_known_branch_ids(registry, warehouse["wh_branches"])
    )


def prepare_sales_load(draft: Draft, sales: DataFrame, registry: DataFrame) -> Screened:
    order_by = get_load_order_columns(sales)
    branches = rules.get_known_branch_ids(registry, draft["wh_branches"])
    id_mappings = rules.deduplicate_id_mappings(sales, order_by)
    related = find_related_sales(draft, id_mappings)
    validation = rules.validate_sales(
        sales,
        _get_existing_id_mappings(draft, related),
        branches,
        order_by,
        id_mappings,
    )
    return Screened.row_by_row(validation, "quarantined_sales", related)


def prepare_expenses_load(
    draft: Draft, expenses: DataFrame, registry: DataFrame
) -> Screened:
    return Screened.row_by_row(
        check_expenses(draft, expenses, registry), "quarantined_expenses"
    )


def load_sales(draft: Draft, sales: Screened) -> LoadCounts:
    """Upsert valid sales by ``transaction_id`` and quarantine the rest."""
    _, counts = run_concurrently(
        draft.store.spark,
        lambda: _refresh_derived_tables(draft, sales, _merge_sales(draft, sales)),
        lambda: _record_load_results(draft, sales, SALES_LEDGER),
    )
    return counts


def load_sales_with_items(
    draft: Draft, sales: Screened
) -> tuple[LoadCounts, LoadCounts]:
    """Load sales and one item row per valid sale and menu item; return the counts for both.

    Order entries with an unknown menu item or quantity 0 are quarantined and not applied.
    """
    spark = draft.store.spark

    def merge_tables() -> LoadCounts:
        sales_rewrite, entries = run_concurrently(
            spark,
            lambda: _merge_sales(draft, sales),
            lambda: _resolve_order_entries(draft, sales.valid),
        )
        item_counts, *_ = run_concurrently(
            spark,
            lambda: _quarantine_entries(draft, entries),
            lambda: _merge_items(draft, entries, sales_rewrite),
            lambda: _refresh_derived_tables(draft, sales, sales_rewrite),
        )
        return item_counts

    return tuple(
        run_concurrently(
            spark,
            lambda: _record_load_results(draft, sales, SALES_LEDGER),
            merge_tables,
        )
    )


def load_expenses(draft: Draft, expenses: Screened) -> LoadCounts:
    """Upsert valid expenses by ``record_id`` and quarantine the rest."""
    _, counts = run_concurrently(
        draft.store.spark,
        lambda: _merge(
            draft, "wh_expenses", expenses, "record_id", EXPENSE_UPDATE_COLUMNS
        ),
        lambda: _record_load_results(draft, expenses, EXPENSES_LEDGER),
    )
    return counts


def delete_sales(draft: Draft, condition: Column) -> None:
    """Delete the sales matching ``condition`` and cascade the delete to their item rows."""
    rewrite = draft.delete_where("wh_sales", condition)
    draft.delete_keys(
        "wh_sale_items", rewrite.before.filter(condition).select("record_id")
    )
    weekly_revenue.refresh(draft, rewrite)


def _get_existing_id_mappings(
    warehouse: TableProvider, existing_sales: DataFrame
) -> DataFrame:
    mappings = existing_sales.select(rules.ID_MAPPING_SCHEMA.names)
    return (
        mappings.unionByName(warehouse[UNSTORED_RECORD_IDS_TABLE])
        if UNSTORED_RECORD_IDS_TABLE in warehouse
        else mappings
    )


def _record_load_results(draft: Draft, rows: Screened, ledger: str) -> LoadCounts:
    """Record applied rows, quarantine rejected rows with their reasons, and log rule violations."""

    def quarantine_rejected() -> list[Row]:
        if rows.refused is None:
            return []
        set_aside(draft, rows.quarantine, rows.refused)
        # Collects one row per distinct combination of violated rules.
        return rows.refused.groupBy("broken_rules").count().collect()

    violations, n_valid, _ = run_concurrently(
        draft.store.spark,
        quarantine_rejected,
        rows.valid.count,
        lambda: record_applied_rows(draft, ledger, rows.valid),
    )
    rule_counts = sum(
        (Counter(dict.fromkeys(rule_names, count)) for rule_names, count in violations),
        Counter(),
    )
    if rule_counts:
        log.warning(
            "%s per broken rule: %s", rows.quarantine, dict(rule_counts.most_common())
        )
    return LoadCounts(n_valid, sum(count for _, count in violations))


def _merge(
    draft: Draft, table: str, rows: Screened, key: str, update_columns: Sequence[str]
) -> RewriteResult:
    order_by = get_load_order_columns(rows.valid)
    incoming = rules.cast_to_table_schema(
        rows.valid, schemas.WAREHOUSE_TABLES[table], keep=order_by
    )

    def upsert_rows(existing: DataFrame) -> DataFrame:
        return upsert(existing, incoming, [key], update_columns, order_by)

    return draft.merge(table, incoming.select(key), upsert_rows, among=rows.related)


def _merge_sales(draft: Draft, sales: Screened) -> RewriteResult:
    return _merge(draft, "wh_sales", sales, "transaction_id", SALE_UPDATE_COLUMNS)


def _refresh_derived_tables(
    draft: Draft, sales: Screened, sales_rewrite: RewriteResult
) -> None:
    """Refresh the optional tables derived from the sales table."""
    weekly_revenue.refresh(draft, sales_rewrite)
    if UNSTORED_RECORD_IDS_TABLE in draft:
        stored_ids = sales_rewrite.after.select(rules.ID_MAPPING_SCHEMA.names)
        draft.append(
            UNSTORED_RECORD_IDS_TABLE,
            rules.select_id_mappings(sales.sent).subtract(stored_ids),
        )


def _resolve_order_entries(draft: Draft, valid_sales: DataFrame) -> DataFrame:
    """Explode cleaned orders into entries, each with its menu item or a rejection ``reason``."""
    entries = explode_order_entries(
        valid_sales,
        "order_items_clean",
        [*get_load_order_columns(valid_sales), "transaction_id"],
    )
    reason = when(isnull("menu_item_id"), "not_on_menu")
    reason = reason.when(col("quantity") == 0, "zero_quantity")
    matched = match_dishes(entries.drop("n_items"), draft["wh_menu_items"])
    return materialize(matched.withColumn("reason", reason), "entries")


def _quarantine_entries(draft: Draft, entries: DataFrame) -> LoadCounts:
    rejected = entries.filter(isnotnull("reason"))
    unmatched_items = (
        rejected.filter(isnull("menu_item_id")).groupBy("item_name").count()
    )
    top_unmatched, counts, _ = run_concurrently(
        draft.store.spark,
        lambda: unmatched_items.orderBy(desc("count"), "item_name").take(
            MAX_LOGGED_ITEMS
        ),
        entries.agg(count_if(isnull("reason")), F.count("reason")).first,
        lambda: set_aside(draft, "quarantined_entries", rejected),
    )
    if top_unmatched:
        log.warning(
            "the commonest items in quarantined_entries: %s", dict(top_unmatched)
        )
    return LoadCounts(*counts)


def _merge_items(
    draft: Draft, entries: DataFrame, sales_rewrite: RewriteResult
) -> None:
    """Upsert one item row per sale and menu item, using the latest entry's quantity.

    Each entry takes the record id that its transaction has after the sales merge, so a sale
    re-sent under a different id does not create orphaned item rows.
    """
    latest_quantity = max_by(
        "quantity", struct(*get_load_order_columns(entries), "entry_pos")
    )
    incoming = (
        entries.filter(isnull("reason"))
        .groupBy("transaction_id", "menu_item_id")
        .agg(latest_quantity.alias("sent_quantity"))
        .join(
            sales_rewrite.after.select("transaction_id", "record_id"), "transaction_id"
        )
        .drop("transaction_id")
    )
    max_id = draft.progress.get(_MAX_ITEM_ID_KEY) or _get_max_item_id(
        draft["wh_sale_items"]
    )

    def upsert_items(existing: DataFrame) -> DataFrame:
        joined = existing.join(incoming, _ITEM_KEY, "full")
        return with_new_ids(
            joined, "new_id", _ITEM_KEY, lit(max_id).cast("long")
        ).select(
            *_ITEM_KEY,
            coalesce("sales_item_id", "new_id").alias("sales_item_id"),
            coalesce("sent_quantity", "quantity").alias("quantity"),
        )

    # Only previously stored sales can have existing item rows, and few sales are re-sent.
    rewrite = draft.merge(
        "wh_sale_items", sales_rewrite.before.select("record_id"), upsert_items
    )
    draft.progress[_MAX_ITEM_ID_KEY] = max(max_id, _get_max_item_id(rewrite.after))


def _get_max_item_id(items: DataFrame) -> int:
    return items.agg(greatest(F.max("sales_item_id"), lit(0))).first()[0]
