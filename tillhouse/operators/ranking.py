"""Rankings and percentage shares for pre-aggregated data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.functions.numbers import percentage


def rank_within_groups(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_column: str,
    by: Sequence[str] = (),
    top: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by`` and limited to ``top`` if given.

    With ``top``, each task applies the limit before the shuffle, so groups can be any size. Without
    it, each group is sorted in one task, which suits data with one row per branch or menu item.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df if top is None else ranked_df.filter(col(rank_column) <= top)


def argmax_label(label: ColumnOrName, metric: ColumnOrName) -> Column:
    """Aggregate to the label with the highest metric, breaking ties by ascending label."""
    return argmin_label(label, -as_column(metric))


def argmin_label(label: ColumnOrName, metric: ColumnOrName) -> Column:
    """Aggregate to the label with the lowest non-null metric, breaking ties by ascending label."""
    metric = as_column(metric)
    return min_by(label, when(metric.isNotNull(), struct(metric, label)))


def collect_top_labels(label: ColumnOrName, rank: ColumnOrName, top: int) -> Column:
    """Aggregate the labels ranked 1 to ``top`` into an array ordered by rank."""
    rank = as_column(rank)
    ranked_label = struct(rank.alias("place"), as_column(label).alias("label"))
    return sort_array(collect_list(when(rank <= top, ranked_label)))["label"]


def with_category_shares(
    counts_df: DataFrame, by: Sequence[str], category_column: str
) -> DataFrame:
    """Add each category's percentage of its group's ``n_records``; flag the largest and smallest."""
    group_stats_df = counts_df.groupBy(*by).agg(
        F.sum("n_records").alias("_all"),
        argmax_label(category_column, "n_records").alias("_largest"),
        argmin_label(category_column, "n_records").alias("_smallest"),
    )
    return counts_df.join(group_stats_df, list(by)).select(
        *by,
        category_column,
        "n_records",
        percentage("n_records", "_all").alias("share_pct"),
        col(category_column).eqNullSafe(col("_largest")).alias("is_largest"),
        col(category_column).eqNullSafe(col("_smallest")).alias("is_smallest"),
    )
