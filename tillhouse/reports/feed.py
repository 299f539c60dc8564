"""Metrics computed from the raw feed, before cleaning or loading. Records are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.functions.sales import is_completed, is_failed, known_total, revenue
from tillhouse.operators.combine import with_labels
from tillhouse.operators.records import is_expense, is_sale, select_sales_and_expenses
from tillhouse.reports.revenue import ALL_BRANCHES


def build_feed_dashboard(records: DataFrame, branch_registry: DataFrame) -> DataFrame:
    """Aggregate transactions, failures, revenue and expenses per branch and across all records."""
    completed_amount = when(is_sale() & is_completed(), col("total_amount"))
    metrics_by_id = (
        select_sales_and_expenses(records)
        .groupBy("branch_id")
        .agg(
            count_if(is_sale()).alias("transactions"),
            count_if(is_sale() & is_failed()).alias("failed"),
            F.sum(completed_amount).alias("revenue"),
            count(completed_amount).alias("orders"),
            sum_or_zero("amount", is_expense()).alias("expenses"),
        )
    )
    aggs = [sum_or_zero(name).alias(name) for name in metrics_by_id.columns[1:]]
    branch_totals = (
        metrics_by_id.join(branch_registry, "branch_id")
        .groupBy("branch_name")
        .agg(*aggs)
    )
    network_totals = with_labels(metrics_by_id.agg(*aggs), branch_name=ALL_BRANCHES)
    return branch_totals.unionByName(network_totals).select(
        "branch_name",
        "transactions",
        "failed",
        "revenue",
        coalesce(safe_divide("revenue", "orders"), lit(0.0)).alias("avg_order_value"),
        "expenses",
    )


def compute_sales_totals_by_status(sales: DataFrame) -> DataFrame:
    """Compute each branch's revenue and its all-status total, which failed sales inflate."""
    return (
        sales.filter(col("branch_id").isNotNull())
        .withColumn("total_amount", known_total())
        .groupBy("branch_id")
        .agg(
            sum_or_zero("total_amount").alias("amount_all_statuses"),
            revenue().alias("revenue"),
            sum_or_zero("total_amount", is_failed()).alias("failed_amount"),
            count_if(isnull("total_amount")).alias("n_without_total"),
        )
    )
