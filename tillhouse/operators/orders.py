"""Parse order text into one row per entry."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    when,
)

from tillhouse.functions.text import (
    entry_name,
    entry_quantity,
    item_key,
    split_entries,
    trim,
)
from tillhouse.operators.combine import broadcast_if_small
from tillhouse.operators.ranking import rank_within_groups


def explode_order_entries(
    sales: DataFrame, text_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per entry with ``keep_cols``, position, item name, quantity and order size."""
    with_entries = sales.select(*keep_cols, split_entries(text_col).alias("entries"))
    # An inner explode would make Spark evaluate the split twice more to filter out empty arrays.
    exploded = with_entries.select(
        *keep_cols,
        size("entries").alias("n_items"),
        posexplode_outer("entries").alias("at", "entry"),
    )
    return exploded.filter(F.col("at").isNotNull()).select(
        *keep_cols,
        (F.col("at") + 1).alias("entry_pos"),
        entry_name(F.col("entry")).alias("item_name"),
        entry_quantity(F.col("entry")).alias("quantity"),
        "n_items",
    )


def match_dishes(entries: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Lowercase ``item_name`` and add the lowest matching ``menu_item_id``, if any."""
    menu_lookup = menu_items.groupBy(item_key("item_name").alias("item_name")).agg(
        F.min("menu_item_id").alias("menu_item_id")
    )
    lowercased = entries.withColumn("item_name", lower("item_name"))
    return lowercased.join(broadcast_if_small(menu_lookup), "item_name", "left")


def unmatched_items(entries: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Return the entry count, distinct row count and total quantity per unmatched item name."""
    return (
        entries.filter(F.col("menu_item_id").isNull())
        .groupBy("item_name")
        .agg(
            count("*").alias("n_entries"),
            count_distinct(*row_key).alias("n_rows"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def top_raw_item_names(
    sales: DataFrame, text_cols: Mapping[str, str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` most frequent verbatim item names per labelled text column, in one pass.

    Text is split only on ', ' and names are case-sensitive, so comparing raw with cleaned text
    shows the effect of cleaning.
    """
    text_by_basis = create_map(
        *(arg for basis, col in text_cols.items() for arg in (lit(basis), col))
    )
    entries = sales.select(explode(text_by_basis).alias("basis", "text")).select(
        "basis", explode(split("text", ", ")).alias("piece")
    )
    item_name = trim(regexp_replace("piece", r"\(x[0-9]+\)\z", ""))
    counts = (
        entries.groupBy("basis", "piece")
        .count()
        .groupBy("basis", item_name.alias("item_name"))
        .agg(F.sum(when(item_name != "", F.col("count"))).alias("n_entries"))
        .filter(F.col("n_entries").isNotNull())
    )
    ranked = rank_within_groups(
        counts, [desc("n_entries"), "item_name"], "item_rank", ["basis"], top_n
    )
    return ranked.select("basis", "item_rank", "item_name", "n_entries")
