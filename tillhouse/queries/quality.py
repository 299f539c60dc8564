"""Data profiling and quality checks for the historical raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import plausibility, profiling, records
from tillhouse.operators.combine import with_labels
from tillhouse.operators.plausibility import SubtotalFence
from tillhouse.plans.review import run_review
from tillhouse.queries.inputs import read_feed_sales
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import DataFolder

_SALE = ("feed_seq", "transaction_id", "branch_id")


def _read_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = DataFolder(spark, data_dir)["raw_records"]
    return records.select_sales_and_expenses(feed).drop("feed_seq")


def quality_review_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all quality checks, write failing sales for review, and return the findings log."""
    data = DataFolder(spark, data_dir)
    return run_review(data["raw_records"], data, new_scratch_path(spark, "review"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls, distinct count and range of populated sale and expense fields."""
    profile = profiling.field_profile(
        _read_feed_fields(spark, data_dir), by=["record_type"]
    )
    return profile.filter(col("n_distinct") > 0)


def field_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts for populated sale and expense fields."""
    profile = profiling.approximate_field_profile(
        _read_feed_fields(spark, data_dir), by=["record_type"]
    )
    return profile.filter(col("null_count") < col("n_rows"))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate transaction IDs and expense record IDs in the feed."""
    feed = DataFolder(spark, data_dir)["raw_records"]
    sales = profiling.duplicate_summary(records.select_sales(feed), "transaction_id")
    expenses = profiling.duplicate_summary(records.select_expenses(feed), "record_id")
    return with_labels(sales, record_type=records.SALE).unionByName(
        with_labels(expenses, record_type=records.EXPENSE)
    )


def subtotal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose subtotal is non-positive or above the upper outlier fence."""
    sales = read_feed_sales(spark, data_dir)
    anomalies = plausibility.subtotal_anomalies(sales, SubtotalFence.exact(sales))
    return anomalies.select(*_SALE, "order_subtotal", "reason", "upper_fence")


def subtotal_fence_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier fence from approximate quartiles and count the sales outside it."""
    sales = read_feed_sales(spark, data_dir)
    summary = plausibility.plausibility_summary(sales, SubtotalFence.approximate(sales))
    return summary.drop("n_empty_completed", "n_negative_dwell")


def plausibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the exact outlier fence and each plausibility check's failure count."""
    sales = read_feed_sales(spark, data_dir)
    return plausibility.plausibility_summary(sales, SubtotalFence.exact(sales))


def empty_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed sales with no order items."""
    empty_orders = read_feed_sales(spark, data_dir).filter(
        plausibility.is_empty_completed_order()
    )
    return empty_orders.select(*_SALE, "total_amount", "transaction_status")


def negative_dwell_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose departure time is earlier than their arrival time."""
    return plausibility.negative_dwell(read_feed_sales(spark, data_dir)).select(
        *_SALE, "customer_arrival_time", "customer_departure_time", "dwell_seconds"
    )


def channel_source_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate order channel and order source, flagging inconsistent pairs."""
    return plausibility.channel_source_crosstab(read_feed_sales(spark, data_dir))


def channel_source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose order channel and order source are inconsistent."""
    mismatches = read_feed_sales(spark, data_dir).filter(
        plausibility.channel_contradicts_source()
    )
    return mismatches.select(*_SALE, "order_channel", "order_source")


def branch_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-branch null rates for sale total, branch name and membership ID."""
    return profiling.branch_quality(DataFolder(spark, data_dir)["raw_records"])


def flagged_vs_other_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates between branches flagged for poor data quality and all others."""
    return profiling.compare_flagged_branches(branch_quality_profile(spark, data_dir))
