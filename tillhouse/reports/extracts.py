"""Denormalized extracts for reporting tools, and control totals for reconciling a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse import schemas
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.combine import broadcast_if_small, union_all
from tillhouse.reports.revenue import cast_to_money
from tillhouse.sources.tables import TableProvider

# The column summed to compute each table's control total.
CONTROL_COLUMNS = {
    "wh_sales": "total_amount",
    "wh_sale_items": "quantity",
    "wh_expenses": "amount",
}


def sales_extract(tables: TableProvider) -> DataFrame:
    """Return all warehouse sales enriched with branch name, manager and region."""
    columns = [name for name in schemas.SALES.names if name != "order_source"]
    columns.insert(columns.index("order_channel") + 1, "order_source")
    sales = tables["wh_sales"].select(columns)
    return _join_branch_details(
        sales, tables, ["branch_name", "branch_manager", "region"]
    )


def get_expense_extract(tables: TableProvider) -> DataFrame:
    """Return all warehouse expenses enriched with branch name and region."""
    return _join_branch_details(
        tables["wh_expenses"], tables, ["branch_name", "region"]
    )


def compute_control_totals(tables: TableProvider) -> DataFrame:
    """Compute ``n_rows`` and ``control_total`` for each warehouse table."""

    def summarize_table(table_name: str) -> DataFrame:
        return tables[table_name].agg(
            lit(table_name).alias("table_name"),
            count("*").alias("n_rows"),
            cast_to_money(sum_or_zero(CONTROL_COLUMNS.get(table_name, lit(0)))).alias(
                "control_total"
            ),
        )

    return union_all(map(summarize_table, schemas.WAREHOUSE_TABLES))


def _join_branch_details(
    facts: DataFrame, tables: TableProvider, branch_cols: Sequence[str]
) -> DataFrame:
    """Join ``facts`` to the branch dimension, placing ``branch_cols`` right after ``branch_id``."""
    branches = broadcast_if_small(
        tables["wh_branches"].select("branch_id", *branch_cols)
    )
    insert_pos = facts.columns.index("branch_id") + 1
    return facts.join(branches, "branch_id").select(
        *facts.columns[:insert_pos], *branch_cols, *facts.columns[insert_pos:]
    )
