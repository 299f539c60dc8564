"""Pre-load audit for rule violations, unique key conflicts and orphaned foreign keys."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from tillhouse.operators import keys, orders, rules
from tillhouse.operators.combine import with_labels, union_all
from tillhouse.operators.rules import Validation
from tillhouse.plans import warehouse
from tillhouse.plans.quarantine import get_load_order_columns
from tillhouse.sources.tables import TableProvider

# Unique keys by name, as (source table, target table, column).
UNIQUE_KEYS = {
    "sale_transaction_id": ("staged_sales", "wh_sales", "transaction_id"),
    "sale_record_id": ("staged_sales", "wh_sales", "record_id"),
    "expense_record_id": ("staged_expenses", "wh_expenses", "record_id"),
    "branch_id": ("branch_registry", "wh_branches", "branch_id"),
    "branch_name": ("branch_registry", "wh_branches", "branch_name"),
    "item_name": ("menu_list", "wh_menu_items", "item_name"),
}
# Foreign keys, as (child table, column, parent table).
FOREIGN_KEYS = (
    ("staged_sales", "branch_id", "wh_branches"),
    ("staged_expenses", "branch_id", "wh_branches"),
    ("wh_sales", "branch_id", "wh_branches"),
    ("wh_expenses", "branch_id", "wh_branches"),
    ("wh_sale_items", "record_id", "wh_sales"),
    ("wh_sale_items", "menu_item_id", "wh_menu_items"),
)


@dataclass(frozen=True)
class LoadAudit:
    """Read-only checks of the reference and staged data in ``tables`` against the warehouse.

    Each check is evaluated lazily.
    """

    tables: TableProvider

    @cached_property
    def sales(self) -> Validation:
        tables = self.tables
        return warehouse.check_sales(
            tables, tables["staged_sales"], tables["branch_registry"]
        )

    @cached_property
    def expenses(self) -> Validation:
        staged_df = self.tables["staged_expenses"]
        registry_df = self.tables["branch_registry"]
        return warehouse.check_expenses(self.tables, staged_df, registry_df)

    @cached_property
    def rule_counts(self) -> DataFrame:
        """Violation counts per source table and rule."""
        validations = {
            "staged_sales": self.sales,
            "staged_expenses": self.expenses,
            "branch_registry": rules.validate_rows(
                self.tables["branch_registry"], rules.BRANCH_RULES
            ),
            "menu_list": rules.validate_rows(
                self.tables["menu_list"], rules.MENU_RULES
            ),
        }
        return union_all(
            with_labels(validations[name].rule_counts, table_name=name)
            for name in validations
        )

    @cached_property
    def key_conflicts(self) -> DataFrame:
        """Incoming unique key values that conflict with stored rows or other incoming rows."""

        def find_conflicts(key_name: str) -> DataFrame:
            source_table, target_table, column = UNIQUE_KEYS[key_name]
            key_expr = lower(column) if column == "record_id" else col(column)
            conflicts_df = keys.key_conflicts(
                self.tables[source_table], self.tables[target_table], key_expr
            )
            return with_labels(conflicts_df, key_name=key_name)

        return union_all(map(find_conflicts, UNIQUE_KEYS))

    @cached_property
    def orphans(self) -> DataFrame:
        """Orphans per foreign key: rows whose branch, sale or menu item is not in the warehouse."""

        def check_foreign_key(child: str, column: str, parent: str) -> DataFrame:
            orphans_df = keys.check_referential_integrity(
                self.tables[child], self.tables[parent], column
            )
            return with_labels(orphans_df, child_table=child, child_column=column)

        return union_all(
            check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS
        )

    @cached_property
    def unmatched_items(self) -> DataFrame:
        """Staged order items with no match in the warehouse menu."""
        sales = self.tables["staged_sales"]
        key_columns = get_load_order_columns(sales)
        entries_df = orders.explode_order_entries(
            sales, "order_items_clean", key_columns
        )
        matched_df = orders.match_dishes(entries_df, self.tables["wh_menu_items"])
        return orders.unmatched_items(matched_df, key_columns)
