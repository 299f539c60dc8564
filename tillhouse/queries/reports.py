"""Reporting queries over the warehouse tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    customers,
    dashboards,
    dishes,
    extracts,
    revenue,
    scorecards,
)
from tillhouse.sources.tables import DataFolder

REPORT_TIME = datetime(2026, 6, 17, 15)


def branch_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the branch manager's KPIs by branch and period."""
    return dashboards.BranchReport(DataFolder(spark, data_dir), now).summary


def regional_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the regional manager's comparison metrics by branch and period."""
    return dashboards.RegionalReport(DataFolder(spark, data_dir), now).summary


def operations_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return network-wide KPIs and the top and bottom branches for each period."""
    return dashboards.OperationsReport(DataFolder(spark, data_dir), now).summary


def period_dashboard(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return branch, region and network profit, discount usage and revenue breakdown by period."""
    return dashboards.PeriodReport(DataFolder(spark, data_dir), now).summary


def period_payment_shares(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return payment method shares by branch and period for the branch and regional reports."""
    return dashboards.BranchReport(DataFolder(spark, data_dir), now).payments


def period_top_items(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top eight menu items by order count for each branch and period."""
    return dashboards.BranchReport(DataFolder(spark, data_dir), now).top_items


def period_imputation_methods(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Break down imputed totals by imputation method for each branch and period."""
    return dashboards.BranchReport(DataFolder(spark, data_dir), now).imputation_methods


def period_branch_rankings(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top five and bottom five branches for each period, with their revenue."""
    return dashboards.OperationsReport(DataFolder(spark, data_dir), now).rankings


def network_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide scorecard metrics by month."""
    return scorecards.build_monthly_scorecard(DataFolder(spark, data_dir), by=())


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all warehouse sales enriched with branch name, manager and region."""
    return extracts.sales_extract(DataFolder(spark, data_dir))


def enriched_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all warehouse expenses enriched with branch name and region."""
    return extracts.get_expense_extract(DataFolder(spark, data_dir))


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly scorecard metrics for each branch.

    Covers revenue, profit, failure rate, membership rate, discount rate, dwell time and units sold.
    """
    return scorecards.build_monthly_scorecard(DataFolder(spark, data_dir))


def quality_issues_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per branch with typo fixes, imputed totals, negative dwell time or no items."""
    return scorecards.count_quality_issues(DataFolder(spark, data_dir))


def revenue_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average order value and rank per branch, from completed sales only."""
    return revenue.rank_branches_by_revenue(DataFolder(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """How revenue is distributed over the regions."""
    return revenue.compute_revenue_by_region(DataFolder(spark, data_dir))


def revenue_vs_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, expenses and profit per branch, along with network-wide profit."""
    return revenue.compute_branch_profit(DataFolder(spark, data_dir))


def top_bottom_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five branches by revenue."""
    return revenue.get_top_and_bottom_branches(DataFolder(spark, data_dir))


def weekly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly network-wide revenue and its week-over-week change."""
    return revenue.compute_weekly_trend(DataFolder(spark, data_dir))


def daily_revenue_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, transaction count and failed transaction count per branch."""
    return revenue.compute_daily_branch_revenue(DataFolder(spark, data_dir))


def revenue_by_payment_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's revenue by payment method and by order channel."""
    return revenue.compute_revenue_by_payment_and_channel(DataFolder(spark, data_dir))


def expense_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses by category, with approved, pending and rejected amounts."""
    return revenue.compute_expense_breakdown(DataFolder(spark, data_dir))


def imputation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of imputed totals and the imputed revenue by branch and month."""
    return revenue.compute_imputation_confidence(DataFolder(spark, data_dir))


def transaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and shares by payment, channel, status, membership and expense category."""
    return customers.transaction_mix(DataFolder(spark, data_dir))


def membership_and_discount_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return membership penetration and discount usage by branch."""
    return customers.membership_and_discounts(DataFolder(spark, data_dir))


def dwell_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average customer dwell time by branch."""
    return customers.dwell_by_branch(DataFolder(spark, data_dir))


def dwell_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average customer dwell time by branch and order size."""
    return customers.dwell_by_order_size(DataFolder(spark, data_dir))


def item_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders containing each menu item."""
    return dishes.order_counts(DataFolder(spark, data_dir))


def top_items_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight menu items by quantity sold, per branch and network-wide."""
    return dishes.best_sellers(DataFolder(spark, data_dir))
