"""Data quality review: run every check over a long feed history and record the findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode_outer, lit, when

from tillhouse import schemas
from tillhouse.functions.sales import formula_total, is_failed
from tillhouse.operators.branches import with_branch_resolved
from tillhouse.operators.combine import skew_safe_join
from tillhouse.operators.formula import matches_total
from tillhouse.operators.plausibility import (
    SubtotalFence,
    is_empty_completed_order,
    is_departure_before_arrival,
)
from tillhouse.operators.records import select_sales
from tillhouse.operators.spelling import Menu, correct_orders
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import TableProvider, create_local_dataframe

_FINDING_SCHEMA = schemas.schema(finding=schemas.STRING)


def run_review(feed: DataFrame, lists: TableProvider, output: str) -> DataFrame:
    """Write the findings table and the flagged sales to a new directory, and return the table.

    ``output/findings`` has one row per check, with the count and share of sales that fail it.
    ``output/sales/finding=NAME`` has the raw rows of those sales. All checks run in a single pass.
    """
    spark = feed.sparkSession
    sales = select_sales(feed)
    fence, enriched, n_sales = run_concurrently(
        spark,
        lambda: SubtotalFence.exact(sales),
        lambda: _with_check_inputs(sales, lists),
        sales.count,
    )
    checks = _build_checks(fence)
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    violations = enriched.select(
        *sales.columns, explode_outer(failed_checks).alias("finding")
    )
    violations = violations.filter(col("finding").isNotNull())
    violations.write.partitionBy("finding").parquet(f"{output}/sales")

    written = spark.read.schema(violations.schema).parquet(f"{output}/sales")
    n_found = coalesce("count", lit(0))
    findings = (
        create_local_dataframe(spark, _FINDING_SCHEMA, zip(checks))
        .join(written.groupBy("finding").count(), "finding", "left")
        .select(
            "finding",
            n_found.alias("n_found"),
            (n_found / max(n_sales, 1)).alias("share"),
        )
    )
    findings.coalesce(1).write.parquet(f"{output}/findings")
    return spark.read.schema(findings.schema).parquet(f"{output}/findings")


def _build_checks(fence: SubtotalFence) -> dict[str, Column]:
    return {
        "missing_total": col("total_amount").isNull(),
        "formula_mismatch": ~matches_total(formula_total()),
        "item_typo": col("order_items_typo_fixed"),
        "missing_branch_name": col("branch_name").isNull(),
        "unknown_branch": ~col("resolved"),
        "failed_with_total": is_failed() & col("total_amount").isNotNull(),
        "negative_dwell": is_departure_before_arrival(),
        "subtotal_anomaly": fence.reason().isNotNull(),
        "empty_completed_order": is_empty_completed_order(),
        "repeated_transaction": col("feed_seq") > col("first_sent"),
    }


def _with_check_inputs(sales: DataFrame, lists: TableProvider) -> DataFrame:
    """Enrich sales with the duplicate, typo and branch lookup columns that the checks need."""
    duplicates = (
        sales.groupBy("transaction_id")
        .agg(F.min("feed_seq").alias("first_sent"), count("transaction_id").alias("n"))
        .filter(col("n") > 1)
    )
    sales = skew_safe_join(
        sales, materialize(duplicates, "repeated"), "transaction_id", "n"
    )
    corrected = correct_orders(sales, Menu.of(lists["menu_list"]))
    return with_branch_resolved(corrected, lists["branch_registry"])
