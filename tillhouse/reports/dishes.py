"""Menu item popularity and order size metrics.

Items are joined to sales on ``record_id``. This join key cannot be skewed, because a sale has at
most one row per menu item. Item names are joined only after aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, explode, lit

from tillhouse.functions.sales import is_completed
from tillhouse.operators.ranking import rank_within_groups
from tillhouse.reports.revenue import ALL_BRANCHES
from tillhouse.sources.tables import TableProvider

TOP_N_ITEMS = 8


def with_order_size(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``order_size``, the total item quantity per sale (0 only for sales with no items)."""
    order_sizes = items.groupBy("record_id").agg(F.sum("quantity").alias("order_size"))
    return sales.join(order_sizes, "record_id", "left").fillna(0, ["order_size"])


def order_counts(tables: TableProvider) -> DataFrame:
    """Rank menu items by the number of warehouse sales that include them, regardless of status."""
    counts = (
        tables["wh_sale_items"]
        .join(tables["wh_sales"], "record_id", "left_semi")
        .groupBy("menu_item_id")
        .agg(count("*").alias("order_count"))
        .join(tables["wh_menu_items"], "menu_item_id")
        .select("menu_item_id", "item_name", "order_count")
    )
    return rank_within_groups(
        counts, [desc("order_count"), "item_name"], "popularity_rank"
    )


def best_sellers(tables: TableProvider, top_n: int = TOP_N_ITEMS) -> DataFrame:
    """Return the top menu items by quantity sold, per branch and across all branches."""
    completed_sales = tables["wh_sales"].filter(is_completed())
    quantities = (
        tables["wh_sale_items"]
        .join(completed_sales, "record_id")
        .groupBy("branch_id", "menu_item_id")
        .agg(F.sum("quantity").alias("quantity"))
        .join(tables["wh_menu_items"], "menu_item_id")
        .withColumn("branch_id", explode(array("branch_id", lit(ALL_BRANCHES))))
        .groupBy("branch_id", "item_name")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    order_by = [desc("total_quantity"), "item_name"]
    top_items = rank_within_groups(
        quantities, order_by, "item_rank", ["branch_id"], top_n
    )
    return top_items.select("branch_id", "item_rank", "item_name", "total_quantity")
