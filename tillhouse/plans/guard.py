"""Reject an entire load if its branches or menu items violate warehouse constraints."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, count

from tillhouse.operators import rules
from tillhouse.operators.branches import with_regions
from tillhouse.operators.combine import with_labels, union_all
from tillhouse.operators.upsert import overwrite_by_key
from tillhouse.sources.tables import TableProvider

DUPLICATE_BRANCH_NAME = "branch_name_repeated"

_STORED_BRANCH_RULES = rules.BRANCH_RULES | {
    "region": "region IS NULL OR length(region) <= 20",
    DUPLICATE_BRANCH_NAME: "n_namesakes = 1",
}


class ReferenceDataError(ValueError):
    """Invalid reference data. ``offenders`` has all rows of ``find_reference_data_violations``."""

    def __init__(self, violations: list[Row]):
        lines = (
            f"{table} {name!r}: {', '.join(failed)}"
            for table, name, failed in violations
        )
        super().__init__(
            "\n".join(["the registry or the menu does not fit the warehouse", *lines])
        )
        self.offenders = violations


def find_reference_data_violations(
    warehouse: TableProvider, lists: TableProvider
) -> DataFrame:
    """Return ``table_name``, ``name`` and ``broken_rules`` for each invalid branch and menu item.

    Tables are validated as they would be after merging the reference data with the existing rows.
    """
    incoming = with_regions(lists["branch_registry"], lists["state_regions"])
    branches = overwrite_by_key(warehouse["wh_branches"], incoming, "branch_id")
    name_count = count("*").over(Window.partitionBy("branch_name"))
    branches = rules.validate_rows(
        branches.withColumn("n_namesakes", name_count), _STORED_BRANCH_RULES
    )
    menus = warehouse["wh_menu_items"], lists["menu_list"]
    item_names = union_all(menu.select("item_name") for menu in menus)
    menu_items = rules.validate_rows(item_names.dropna().distinct(), rules.MENU_RULES)

    def select_violations(
        validation: rules.Validation, table_name: str, key: str
    ) -> DataFrame:
        violations = validation.quarantined.select(
            col(key).alias("name"), "broken_rules"
        )
        return with_labels(violations, table_name=table_name)

    return select_violations(branches, "wh_branches", "branch_id").unionByName(
        select_violations(menu_items, "wh_menu_items", "item_name")
    )


def validate_reference_data(warehouse: TableProvider, lists: TableProvider) -> None:
    """Raise ``ReferenceDataError`` if there are any violations.

    Collecting them is safe because reference data does not grow with sales volume.
    """
    if violations := sorted(find_reference_data_violations(warehouse, lists).collect()):
        raise ReferenceDataError(violations)
