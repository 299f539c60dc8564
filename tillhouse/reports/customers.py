"""Customer metrics: transaction mix, membership, discount usage and dwell time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.numbers import safe_divide, rounded_ratio
from tillhouse.functions.sales import is_discounted, visit_seconds
from tillhouse.operators.combine import with_labels
from tillhouse.operators.ranking import with_category_shares
from tillhouse.reports.dishes import with_order_size
from tillhouse.sources.tables import TableProvider


def customer_kind() -> Column:
    return when(col("membership_id").isNull(), "Walk-ins").otherwise("Members")


def mean_dwell_minutes() -> Column:
    """Return an aggregate for mean dwell time in minutes, excluding non-positive durations."""
    return safe_divide(F.sum(visit_seconds()), count(visit_seconds()) * 60)


def transaction_mix(tables: TableProvider) -> DataFrame:
    """Compute counts and shares by payment, channel, status, membership and expense category."""
    dimensions = [
        "payment_method",
        "order_channel",
        "transaction_status",
        "customer_kind",
    ]
    grouped = (
        tables["wh_sales"]
        .withColumn("customer_kind", customer_kind())
        .groupBy(dimensions)
    )
    sales_counts = grouped.count().unpivot("count", dimensions, "dimension", "category")
    expense_counts = (
        tables["wh_expenses"].groupBy(col("expense_category").alias("category")).count()
    )
    counts = (
        sales_counts.unionByName(
            with_labels(expense_counts, dimension="expense_category")
        )
        .groupBy("dimension", "category")
        .agg(F.sum("count").alias("n_records"))
    )
    return with_category_shares(counts, ["dimension"], "category")


def membership_and_discounts(tables: TableProvider) -> DataFrame:
    """Compute each branch's share of member transactions and of discounted transactions."""
    counts = (
        tables["wh_sales"]
        .groupBy("branch_id")
        .agg(
            count("*").alias("transactions"),
            count("membership_id").alias("n_member"),
            count_if(is_discounted()).alias("n_discounted"),
        )
    )
    branches = tables["wh_branches"].select("branch_id", "branch_name")
    return (
        branches.join(counts, "branch_id", "left")
        .fillna(0)
        .withColumn("membership_penetration", safe_divide("n_member", "transactions"))
        .withColumn("discount_usage_rate", safe_divide("n_discounted", "transactions"))
    )


def dwell_by_branch(tables: TableProvider) -> DataFrame:
    """Compute the visit count and mean dwell time per branch."""
    avg_minutes = rounded_ratio(
        F.sum(visit_seconds()), count("*") * 60, 2, half_up=True
    )
    return (
        _get_valid_visits(tables)
        .groupBy("branch_id")
        .agg(count("*").alias("n_visits"), avg_minutes.alias("avg_dwell_minutes"))
        .join(tables["wh_branches"], "branch_id")
        .select("branch_id", "branch_name", "n_visits", "avg_dwell_minutes")
    )


def dwell_by_order_size(tables: TableProvider) -> DataFrame:
    """Compute the visit count, mean dwell time and mean total by branch and units ordered."""
    return (
        with_order_size(_get_valid_visits(tables), tables["wh_sale_items"])
        .groupBy("branch_id", "order_size")
        .agg(
            count("*").alias("n_visits"),
            mean_dwell_minutes().alias("avg_dwell_minutes"),
            safe_divide(F.sum("total_amount"), count("*")).alias("avg_total"),
        )
    )


def _get_valid_visits(tables: TableProvider) -> DataFrame:
    return tables["wh_sales"].filter(visit_seconds().isNotNull())
