"""Branch scorecards for performance and data quality metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest

from tillhouse.functions.columns import alias_columns
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.functions.sales import is_completed, is_discounted, is_failed, revenue
from tillhouse.functions.times import month_start
from tillhouse.reports.customers import mean_dwell_minutes
from tillhouse.reports.dishes import with_order_size
from tillhouse.reports.revenue import cast_to_money
from tillhouse.sources.tables import TableProvider


def build_monthly_scorecard(
    tables: TableProvider, by: Sequence[str] = ("branch_id",)
) -> DataFrame:
    """Return sales, profit and customer metrics for each group and month with a sale or expense."""
    n_sales = count("*")
    ratio_metrics = {
        "avg_order_value": safe_divide(revenue(), count_if(is_completed())),
        "failed_rate": count_if(is_failed()) / n_sales,
        "membership_rate": count("membership_id") / n_sales,
        "discount_rate": count_if(is_discounted()) / n_sales,
        "avg_dwell_minutes": mean_dwell_minutes(),
    }
    monthly_sales = (
        with_order_size(tables["wh_sales"], tables["wh_sale_items"])
        .groupBy(*by, month_start("customer_arrival_time").alias("month_start"))
        .agg(
            n_sales.alias("transactions"),
            revenue().alias("earned"),
            sum_or_zero("order_size", is_completed()).alias("units_sold"),
            *alias_columns(**ratio_metrics),
        )
    )
    monthly_expenses = (
        tables["wh_expenses"]
        .groupBy(*by, month_start("expense_date").alias("month_start"))
        .agg(F.sum("amount").alias("spent"))
    )
    monthly_metrics = monthly_sales.join(monthly_expenses, [*by, "month_start"], "full")
    return monthly_metrics.fillna(
        0, ["transactions", "earned", "units_sold", "spent"]
    ).select(
        *by,
        "month_start",
        "transactions",
        cast_to_money(col("earned")).alias("revenue"),
        "units_sold",
        cast_to_money(col("spent")).alias("expenses"),
        cast_to_money(col("earned") - col("spent")).alias("profit"),
        *ratio_metrics,
    )


def count_quality_issues(tables: TableProvider) -> DataFrame:
    """Count sales per branch with a typo fix, imputation, negative dwell, no items or any issue."""
    issue_conditions = {
        "n_typo_fixed": col("order_items_typo_fixed"),
        "n_imputed": col("total_amount_imputed"),
        "n_negative_dwell": col("customer_departure_time")
        < col("customer_arrival_time"),
        "n_without_items": is_completed() & (col("order_size") == 0),
    }
    issue_counts = (
        with_order_size(tables["wh_sales"], tables["wh_sale_items"])
        .groupBy("branch_id")
        .agg(
            count("*").alias("n_sales"),
            *(
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
            count_if(greatest(*issue_conditions.values())).alias("n_with_issue"),
        )
    )
    branches = tables["wh_branches"].select("branch_id", "branch_name", "region")
    return (
        branches.join(issue_counts, "branch_id", "left")
        .fillna(0)
        .withColumn("issue_rate", safe_divide("n_with_issue", "n_sales"))
    )
