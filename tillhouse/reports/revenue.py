"""Revenue and expense reports built from the warehouse tables.

Facts are aggregated by branch before any join, which avoids double counting and join skew from
high-volume branches. Window functions run only on aggregates: one row per branch, region or week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    replace,
    unix_date,
)

from tillhouse.functions.columns import ColumnOrName, alias_columns
from tillhouse.functions.numbers import percentage, safe_divide, sum_or_zero
from tillhouse.functions.sales import (
    ALGEBRAIC,
    BRANCH_MEDIAN,
    REGRESSION,
    is_completed,
    is_failed,
    revenue,
)
from tillhouse.functions.times import month_start, week_start
from tillhouse.operators.combine import with_labels
from tillhouse.operators.ranking import rank_within_groups
from tillhouse.schemas import MONEY_SUM
from tillhouse.sources.tables import TableProvider

ALL_BRANCHES = "All branches"
# Every branch name is prefixed with the chain name, which reports strip for display.
CHAIN_PREFIX = "Brindlepot "
DEFAULT_TOP_N = 5


def cast_to_money(amount: Column) -> Column:
    """Cast a monetary total to the decimal type used by all reports."""
    return amount.cast(MONEY_SUM)


def display_name(branch_name: ColumnOrName, prefix: str = CHAIN_PREFIX) -> Column:
    return replace(branch_name, lit(prefix), lit(""))


def aggregate_branch_revenue(tables: TableProvider) -> DataFrame:
    """Return ``revenue`` and ``n_completed`` for each branch with a completed sale."""
    return (
        tables["wh_sales"]
        .filter(is_completed())
        .groupBy("branch_id")
        .agg(
            cast_to_money(F.sum("total_amount")).alias("revenue"),
            count("*").alias("n_completed"),
        )
        .join(tables["wh_branches"], "branch_id")
    )


def rank_branches_by_revenue(tables: TableProvider) -> DataFrame:
    """Return the revenue, average order value and revenue rank of each branch."""
    branch_metrics = aggregate_branch_revenue(tables).select(
        "branch_id",
        "branch_name",
        "revenue",
        "n_completed",
        safe_divide("revenue", "n_completed").alias("avg_order_value"),
    )
    return rank_within_groups(
        branch_metrics, [desc("revenue"), "branch_name"], "revenue_rank"
    )


def compute_revenue_by_region(tables: TableProvider) -> DataFrame:
    """Return revenue, active branch count and revenue share per region, excluding null regions."""
    region_totals = (
        aggregate_branch_revenue(tables)
        .filter(col("region").isNotNull())
        .groupBy("region")
        .agg(
            cast_to_money(F.sum("revenue")).alias("revenue"),
            count("*").alias("n_branches"),
        )
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return region_totals.withColumn(
        "revenue_share", safe_divide("revenue", total_revenue)
    )


def compute_branch_profit(tables: TableProvider) -> DataFrame:
    """Return revenue, expenses and profit for every branch, active or not, plus network profit."""
    grouped_sales = tables["wh_sales"].filter(is_completed()).groupBy("branch_id")
    grouped_expenses = tables["wh_expenses"].groupBy("branch_id")
    branch_revenue = coalesce("earned", lit(0))
    branch_expenses = coalesce("spent", lit(0))
    return (
        tables["wh_branches"]
        .join(
            grouped_sales.agg(F.sum("total_amount").alias("earned")),
            "branch_id",
            "left",
        )
        .join(grouped_expenses.agg(F.sum("amount").alias("spent")), "branch_id", "left")
        .select(
            "branch_id",
            "branch_name",
            cast_to_money(branch_revenue).alias("revenue"),
            cast_to_money(branch_expenses).alias("expenses"),
            cast_to_money(branch_revenue - branch_expenses).alias("profit"),
        )
        .withColumn(
            "network_profit", cast_to_money(F.sum("profit").over(Window.partitionBy()))
        )
    )


def get_top_and_bottom_branches(
    tables: TableProvider, top: int = DEFAULT_TOP_N, prefix: str = CHAIN_PREFIX
) -> DataFrame:
    """Return the top and bottom branches by revenue. With few branches, the lists may overlap."""
    branches = aggregate_branch_revenue(tables)

    def build_ranking(label: str, sort_order: Column) -> DataFrame:
        ranked = rank_within_groups(
            branches, [sort_order, "branch_name"], "place", top=top
        ).select(
            "place",
            "branch_id",
            display_name("branch_name", prefix).alias("display_name"),
            "revenue",
        )
        return with_labels(ranked, ranking=label)

    return build_ranking("top", desc("revenue")).unionByName(
        build_ranking("bottom", asc("revenue"))
    )


def compute_weekly_trend(tables: TableProvider) -> DataFrame:
    """Return weekly network revenue and its week-over-week change (null without a prior week)."""
    weekly_revenue = (
        tables["wh_sales"]
        .filter(is_completed())
        .groupBy(week_start("customer_arrival_time").alias("week_start"))
        .agg(cast_to_money(F.sum("total_amount")).alias("revenue"))
    )
    previous_week_window = Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    revenue_change = col("revenue") - first("revenue").over(previous_week_window)
    return weekly_revenue.withColumn("revenue_change", cast_to_money(revenue_change))


def compute_daily_branch_revenue(tables: TableProvider) -> DataFrame:
    """Return revenue, transaction count and failure count per branch and customer arrival date."""
    sale_date = col("customer_arrival_time").cast("date").alias("sale_date")
    return (
        tables["wh_sales"]
        .groupBy("branch_id", sale_date)
        .agg(
            cast_to_money(revenue()).alias("revenue"),
            count("*").alias("transactions"),
            count_if(is_failed()).alias("failed"),
        )
    )


def compute_revenue_by_payment_and_channel(tables: TableProvider) -> DataFrame:
    """Break down each branch's revenue by payment method and, separately, by order channel."""
    dimensions = ["payment_method", "order_channel"]
    partial_totals = (
        tables["wh_sales"]
        .filter(is_completed())
        .groupBy("branch_id", *dimensions)
        .agg(count("*").alias("n"), F.sum("total_amount").alias("total"))
    )
    breakdown = (
        partial_totals.unpivot(
            ["branch_id", "n", "total"], dimensions, "dimension", "category"
        )
        .groupBy("branch_id", "dimension", "category")
        .agg(
            F.sum("n").alias("n_completed"),
            cast_to_money(F.sum("total")).alias("revenue"),
        )
    )
    branch_revenue = F.sum("revenue").over(Window.partitionBy("branch_id", "dimension"))
    return breakdown.withColumn("revenue_share", safe_divide("revenue", branch_revenue))


def compute_expense_breakdown(tables: TableProvider) -> DataFrame:
    """Return expenses per category, split by approval status, with each category's share."""
    expenses = tables["wh_expenses"]
    sums_by_status = {
        f"{status.lower()}_amount": cast_to_money(
            sum_or_zero("amount", col("approval_status") == status)
        )
        for status in ("APPROVED", "PENDING", "REJECTED")
    }
    category_totals = expenses.groupBy("expense_category").agg(
        count("*").alias("n_expenses"),
        cast_to_money(F.sum("amount")).alias("expenses"),
        *alias_columns(**sums_by_status),
    )
    # Categories are free text and may have high cardinality, so avoid an unpartitioned window.
    total_expenses = expenses.agg(F.sum("amount")).scalar()
    return category_totals.withColumn(
        "expense_share", safe_divide("expenses", total_expenses)
    )


def compute_imputation_confidence(tables: TableProvider) -> DataFrame:
    """Return the count and revenue of sales with imputed totals, per branch and month."""
    is_imputed = col("total_amount_imputed")
    methods = {
        "n_algebraic": ALGEBRAIC,
        "n_regression": REGRESSION,
        "n_median": BRANCH_MEDIAN,
    }
    counts_by_method = {
        name: count_if(is_imputed & (col("imputation_method") == method))
        for name, method in methods.items()
    }
    imputed_revenue = sum_or_zero("total_amount", is_imputed & is_completed())
    return (
        tables["wh_sales"]
        .groupBy("branch_id", month_start("customer_arrival_time").alias("month_start"))
        .agg(
            count("*").alias("n_sales"),
            count_if(is_imputed).alias("imputed_count"),
            percentage(count_if(is_imputed), count("*")).alias("imputed_pct"),
            *alias_columns(**counts_by_method),
            cast_to_money(revenue()).alias("revenue"),
            cast_to_money(imputed_revenue).alias("imputed_revenue"),
            percentage(imputed_revenue, revenue()).alias("imputed_revenue_pct"),
        )
    )
