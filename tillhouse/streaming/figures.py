"""Streaming aggregations of daily metrics.

No watermark is used, because arbitrarily late rows must still be counted. State stays small
because it holds one row per region or branch per day, rather than one per sale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.sales import is_completed
from tillhouse.functions.times import parse_time
from tillhouse.operators.combine import broadcast_if_small
from tillhouse.operators.records import select_sales
from tillhouse.operators.spelling import Menu, correct_orders
from tillhouse.sources.store import Draft, TableStore
from tillhouse.streaming.sink import publish_stream

DAILY_REVENUE = "daily_region_revenue"
BRANCH_QUALITY = "daily_branch_quality"
# Input columns read by each stream.
REVENUE_FIELDS = (
    "branch_id",
    "transaction_status",
    "customer_arrival_time",
    "total_amount",
)
QUALITY_FIELDS = (
    "record_type",
    "branch_id",
    "branch_name",
    "ingested_at",
    "order_items",
    "total_amount",
)


def start_daily_revenue(
    store: TableStore,
    sales_df: DataFrame,
    branches_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of loaded sales into completed sales and revenue per region and day."""
    regions_df = broadcast_if_small(branches_df.select("branch_id", "region").dropna())
    daily_df = (
        sales_df.filter(is_completed())
        .join(regions_df, "branch_id")
        .groupBy(col("customer_arrival_time").cast("date").alias("sale_date"), "region")
        .agg(
            count("*").alias("n_completed"),
            F.sum("total_amount").cast(schemas.MONEY_SUM).alias("revenue"),
        )
    )
    return _publish_aggregate(daily_df, store, DAILY_REVENUE, every)


def start_branch_quality(
    store: TableStore, feed: DataFrame, menu: Menu, every: str | None = None
) -> StreamingQuery:
    """Count sales with a null total, null branch name or typo, per branch and ingestion date."""
    df = select_sales(feed).withColumn(
        "ingest_date", parse_time("ingested_at").cast("date")
    )
    group_keys = ["branch_id", "ingest_date"]
    daily_df = (
        correct_orders(df.dropna(subset=group_keys), menu)
        .groupBy(group_keys)
        .agg(
            count("*").alias("n_sales"),
            count_if(isnull("total_amount")).alias("n_missing_total"),
            count_if(isnull("branch_name")).alias("n_missing_name"),
            count_if("order_items_typo_fixed").alias("n_typo_fixed"),
        )
    )
    return _publish_aggregate(daily_df, store, BRANCH_QUALITY, every)


def _publish_aggregate(
    agg_df: DataFrame, store: TableStore, name: str, every: str | None
) -> StreamingQuery:
    """Publish a streaming aggregate as a table, overwriting it after each micro-batch."""

    def overwrite(draft: Draft, batch_df: DataFrame) -> None:
        draft.replace(name, batch_df)

    return publish_stream(
        agg_df, store, name, {name: agg_df.schema}, overwrite, every, "complete"
    )
