"""End-to-end runs of the cleaning pipeline and scheduled jobs, from landing files to output."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillhouse import schemas
from tillhouse.functions.sales import exact_total
from tillhouse.operators.records import select_expenses
from tillhouse.plans import cleaning, scheduled
from tillhouse.plans.drills import inject_failure_after_write
from tillhouse.queries.inputs import create_landing_folder, copy_warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_tables import read_csv
from tillhouse.sources.landing import (
    PullWindow,
    broken_files,
    flatten_records,
    read_batches,
)
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import DataFolder

LAST_LOAD = datetime(2026, 6, 17, 15, 51)
OVERLAPPING_WINDOWS = (
    PullWindow(until=datetime(2026, 6, 19)),
    PullWindow(datetime(2026, 6, 18), datetime(2026, 6, 22)),
    PullWindow(datetime(2026, 6, 21)),
)


def clean_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all batch files and read back the sales appended to the CSV table."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "cleaned")
    cleaning.run_cleaning(spark, create_landing_folder(data), data, output=output_dir)
    return read_csv(
        spark, f"{output_dir}/{cleaning.SALES_CSV}", schemas.CLEANED_SALES
    ).select(
        "object_key",
        "record_pos",
        "transaction_id",
        "branch_id",
        "branch_name",
        "branch_manager",
        "order_items_clean",
        "order_items_typo_fixed",
        exact_total().alias("exact_total"),
        "total_amount",
        "total_amount_imputed",
        "imputation_method",
        "imputation_flagged_implausible",
    )


def clean_expenses_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the expenses in all batch files and read back the rows appended to the CSV table."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "cleaned")
    batches = read_batches(spark, create_landing_folder(data))
    expenses = select_expenses(flatten_records(batches))
    unknown_branches = cleaning.unknown_branches(expenses, data)
    run_concurrently(
        spark,
        lambda: broken_files(batches).write.parquet(f"{output_dir}/broken_files"),
        lambda: unknown_branches.write.parquet(f"{output_dir}/unknown_branches"),
        lambda: cleaning.warn_of_unknown_branches(expenses, data),
        lambda: cleaning.save_expenses(
            cleaning.clean_expenses(expenses, data), output_dir
        ),
    )
    return read_csv(
        spark, f"{output_dir}/{cleaning.EXPENSES_CSV}", schemas.CLEANED_EXPENSES
    ).select(
        "object_key",
        "record_pos",
        "record_id",
        "batch_id",
        "branch_id",
        "branch_name",
        *schemas.EXPENSE_ONLY_FIELDS,
        "ingested_at",
    )


def clean_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all batch files without writing output and return the run's counters."""
    data = DataFolder(spark, data_dir)
    return cleaning.run_cleaning(spark, create_landing_folder(data), data).counters


def clean_run_branch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all batch files and read back the per-branch data quality scorecard."""
    return _run_and_read_report(
        spark, data_dir, "branch_scorecard", "cleaned_flagged_comparison"
    )


def clean_run_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all batch files and read back the sales flagged for review."""
    return _run_and_read_report(spark, data_dir, "findings", "duplicates")


def scheduled_clean_and_load(
    spark: SparkSession, data_dir: str, since: datetime = LAST_LOAD
) -> DataFrame:
    """Clean, archive and load files landed from ``since`` onward; return sales with item counts."""
    data = DataFolder(spark, data_dir)
    warehouse = copy_warehouse(data)
    processed_dir = new_scratch_path(spark, "processed")
    scheduled.run_scheduled(
        warehouse, create_landing_folder(data), data, processed_dir, PullWindow(since)
    )
    snapshot = warehouse.snapshot()
    item_counts = snapshot["wh_sale_items"].groupBy("record_id").count()
    return (
        snapshot["wh_sales"]
        .join(item_counts, "record_id", "left")
        .select(
            "transaction_id",
            "record_id",
            "branch_id",
            "transaction_status",
            "payment_method",
            "order_subtotal",
            "total_amount",
            exact_total().alias("exact_total"),
            "imputation_method",
            coalesce("count", lit(0)).alias("n_item_rows"),
        )
    )


def scheduled_overlapping_runs(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[PullWindow] = OVERLAPPING_WINDOWS,
) -> DataFrame:
    """Poll expenses in overlapping windows; fail and retry the second run to test recovery."""
    data = DataFolder(spark, data_dir)
    warehouse = copy_warehouse(data, "wh_branches", "wh_expenses")
    landing = create_landing_folder(data)
    for run_number, window in enumerate(windows, 1):
        poll = partial(
            scheduled.poll_expenses, landing=landing, lists=data, window=window
        )
        if run_number == 2:
            inject_failure_after_write(warehouse, "wh_expenses", poll)
        poll(warehouse)
    return warehouse.snapshot()["wh_expenses"]


def _run_and_read_report(
    spark: SparkSession, data_dir: str, part: str, companion: str
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "cleaned")
    landing = create_landing_folder(data)
    run = cleaning.run_cleaning(
        spark, landing, data, output=output_dir, reports=[part, companion]
    )
    return spark.read.schema(getattr(run, part).schema).parquet(
        run.report_path(output_dir, part)
    )
