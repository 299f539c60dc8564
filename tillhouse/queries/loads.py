"""Pre-load validation queries, plus loads and deletes run against a copy of the warehouse."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse import schemas
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.sales import is_failed
from tillhouse.functions.times import time_literal
from tillhouse.operators.combine import with_labels, skew_safe_join, union_all
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.records import is_expense, is_sale
from tillhouse.operators.upsert import highest_id, overwrite_by_key
from tillhouse.plans import loading, warehouse, weekly_revenue
from tillhouse.plans.audit import LoadAudit
from tillhouse.plans.cleaning import EXPENSES_CSV, SALES_CSV
from tillhouse.plans.drills import inject_failure_after_write
from tillhouse.plans.retry import retry_quarantine
from tillhouse.queries.inputs import copy_warehouse
from tillhouse.reports.extracts import compute_control_totals
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_tables import append_csv
from tillhouse.sources.lists import ReferenceDataFolder
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import DataFolder, TableProvider

RETENTION_START = datetime(2026, 4, 1)


def sales_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse validation rules that each staged sale violates."""
    return LoadAudit(DataFolder(spark, data_dir)).sales.violations("line_seq")


def expense_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse validation rules that each staged expense violates."""
    return LoadAudit(DataFolder(spark, data_dir)).expenses.violations("line_seq")


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows that violate each rule, to help prioritise upstream fixes."""
    return LoadAudit(DataFolder(spark, data_dir)).rule_counts


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming unique key values that conflict with stored or other incoming rows."""
    return LoadAudit(DataFolder(spark, data_dir)).key_conflicts


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per foreign key, the rows that reference a missing branch, sale or menu item."""
    return LoadAudit(DataFolder(spark, data_dir)).orphans


def unmatched_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged items the loader would reject because they are not in the menu table."""
    return LoadAudit(DataFolder(spark, data_dir)).unmatched_items


def upsert_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registry and return the branch table with each row's load action."""
    data = DataFolder(spark, data_dir)
    draft = copy_warehouse(data, "wh_branches").draft()
    warehouse.merge_branches(draft, data["branch_registry"], data["state_regions"])
    return overwrite_by_key(
        data["wh_branches"], draft.publish()["wh_branches"], "branch_id"
    )


def insert_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing menu items and return the menu table with each item's pre-load ID."""
    data = DataFolder(spark, data_dir)
    draft = copy_warehouse(data, "wh_menu_items").draft()
    warehouse.insert_dishes(draft, data["menu_list"])
    existing_items = data["wh_menu_items"].withColumnRenamed(
        "menu_item_id", "stored_id"
    )
    menu = draft.publish()["wh_menu_items"].join(existing_items, "item_name", "left")
    return menu.withColumn("is_new", col("stored_id").isNull())


def upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged sales and return the resulting sales table."""
    data = DataFolder(spark, data_dir)
    draft = copy_warehouse(data, "wh_branches", "wh_sales").draft()
    validated = warehouse.prepare_sales_load(
        draft, data["staged_sales"], data["branch_registry"]
    )
    warehouse.load_sales(draft, validated)
    other_columns = [name for name in schemas.SALES.names if name != "transaction_id"]
    return draft.publish()["wh_sales"].select("transaction_id", *other_columns)


def upsert_sale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the items of valid staged sales and return the item table with new rows flagged."""
    data = DataFolder(spark, data_dir)
    draft = copy_warehouse(
        data, *schemas.WAREHOUSE_TABLES.keys() - {"wh_expenses"}
    ).draft()
    validated = warehouse.prepare_sales_load(
        draft, data["staged_sales"], data["branch_registry"]
    )
    warehouse.load_sales_with_items(draft, validated)
    is_new = col("sales_item_id") > highest_id(data["wh_sale_items"], "sales_item_id")
    return draft.publish()["wh_sale_items"].select(
        "record_id", "menu_item_id", "quantity", is_new.alias("is_new"), "sales_item_id"
    )


def upsert_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged expenses and return the resulting expense table."""
    data = DataFolder(spark, data_dir)
    draft = copy_warehouse(data, "wh_branches", "wh_expenses").draft()
    validated = warehouse.prepare_expenses_load(
        draft, data["staged_expenses"], data["branch_registry"]
    )
    warehouse.load_expenses(draft, validated)
    return draft.publish()["wh_expenses"]


def load_and_refresh_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged sales and return the weekly revenue aggregates that changed."""
    data = DataFolder(spark, data_dir)
    draft = copy_warehouse(data, "wh_branches", "wh_sales").draft()
    validated, _ = run_concurrently(
        spark,
        lambda: warehouse.prepare_sales_load(
            draft, data["staged_sales"], data["branch_registry"]
        ),
        lambda: weekly_revenue.track(draft),
    )
    revenue_before = draft[weekly_revenue.TABLE]
    warehouse.load_sales(draft, validated)
    return weekly_revenue.changes(revenue_before, draft.publish()[weekly_revenue.TABLE])


def delete_sales_cascade(
    spark: SparkSession, data_dir: str, condition: Column | None = None
) -> DataFrame:
    """Cascade-delete sales (default: old failed ones); count deleted and remaining rows by branch."""
    if condition is None:
        condition = is_failed() & (
            col("customer_arrival_time") < time_literal(RETENTION_START)
        )
    data = DataFolder(spark, data_dir)
    draft = copy_warehouse(data, "wh_sales", "wh_sale_items").draft()
    warehouse.delete_sales(draft, condition)
    snapshot = draft.publish()
    deleted = _count_sales_and_items(
        data["wh_sales"].filter(condition), data["wh_sale_items"], "deleted"
    )
    remaining = _count_sales_and_items(
        snapshot["wh_sales"], snapshot["wh_sale_items"], "left"
    )
    return (
        deleted.join(remaining, "branch_id", "full").drop("quantity_deleted").fillna(0)
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five tables from CSV and return their before/after row counts and control totals."""
    data = DataFolder(spark, data_dir)
    store = copy_warehouse(data)
    report = loading.load_folder(store, _write_loader_inputs(data))
    # Only sales and expenses are staged as rows; a rejected order entry belongs to a loaded row.
    table_name = col("table_name")
    quarantined = when(table_name == "wh_sales", report["wh_sales"].quarantined)
    quarantined = quarantined.when(
        table_name == "wh_expenses", report["wh_expenses"].quarantined
    ).otherwise(0)
    counts_before = compute_control_totals(data).selectExpr(
        "table_name", "n_rows AS rows_before"
    )
    return counts_before.join(
        compute_control_totals(store.snapshot()), "table_name"
    ).select(
        "table_name",
        "rows_before",
        col("n_rows").alias("rows_after"),
        quarantined.cast("long").alias("rows_quarantined"),
        "control_total",
    )


def warehouse_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid batches and return each batch's commit status and insert counts."""
    data = DataFolder(spark, data_dir)
    store = copy_warehouse(data)
    loading.run_load(
        store, data, data["staged_sales"], data["staged_expenses"], strict=True
    )
    snapshot = store.snapshot()

    def count_inserted_rows(table: str, key: str, alias: str) -> DataFrame:
        # An inserted row keeps the ID of the batch it first arrived in.
        inserted = snapshot[table].join(data[table], key, "left_anti")
        return inserted.groupBy("batch_id").agg(count("*").alias(alias))

    return (
        snapshot[loading.BATCH_VERDICTS]
        .drop("load_version")
        .join(
            count_inserted_rows("wh_sales", "transaction_id", "n_new_sales"),
            "batch_id",
            "left",
        )
        .join(
            count_inserted_rows("wh_expenses", "record_id", "n_new_expenses"),
            "batch_id",
            "left",
        )
        .fillna(0)
    )


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals visible to readers after an injected load failure, a restart and a rerun."""
    data = DataFolder(spark, data_dir)
    store = copy_warehouse(data)
    load = partial(loading.load_folder, folder=_write_loader_inputs(data))
    inject_failure_after_write(store, "wh_sales", load)
    snapshots = {"stopped": store.snapshot()}
    for stage in ("restarted", "replayed"):
        load(store)
        snapshots[stage] = store.snapshot()
    totals = union_all(
        with_labels(compute_control_totals(snapshots[stage]), stage=stage)
        for stage in snapshots
    )

    def pivot_metric(table: str, column: str) -> Column:
        return F.max(when(col("table_name") == table, col(column)))

    return totals.groupBy("stage").agg(
        *(
            pivot_metric(name, "n_rows").alias(name.replace("wh_", "n_"))
            for name in schemas.WAREHOUSE_TABLES
        ),
        pivot_metric("wh_sales", "control_total").alias("sales_total"),
        pivot_metric("wh_sale_items", "control_total")
        .cast("long")
        .alias("item_quantity"),
        pivot_metric("wh_expenses", "control_total").alias("expense_total"),
    )


def quarantine_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry quarantined rows with manual fixes and return their outcomes in row and batch mode."""
    data = DataFolder(spark, data_dir)

    def load_and_retry(mode: str) -> DataFrame:
        store = copy_warehouse(data)
        staged = (data["staged_sales"], data["staged_expenses"])
        loading.run_load(store, data, *staged, strict=mode == "batches")
        outcomes = retry_quarantine(store, data["sale_fixes"], data["expense_fixes"])
        return with_labels(
            _with_stored_values(outcomes, store.snapshot()), load_mode=mode
        )

    tasks = (partial(load_and_retry, mode) for mode in ("rows", "batches"))
    return union_all(run_concurrently(spark, *tasks))


def _with_stored_values(outcomes: DataFrame, snapshot: TableProvider) -> DataFrame:
    """Join each retried row to its current warehouse values on the business key."""

    def prefilter_by_retried_keys(
        table: str, type_filter: Column, key: str
    ) -> DataFrame:
        keys = outcomes.filter(type_filter).select(col("business_key").alias(key))
        return KeySet.of(keys).candidates(snapshot[table])

    sales = prefilter_by_retried_keys("wh_sales", is_sale(), "transaction_id")
    items = KeySet.of(sales.select("record_id")).candidates(snapshot["wh_sale_items"])
    units = items.groupBy("record_id").agg(F.sum("quantity").alias("units"))
    sales = sales.join(units, "record_id", "left").select(
        "transaction_id", "batch_id", "total_amount", "transaction_status", "units"
    )
    expenses = prefilter_by_retried_keys(
        "wh_expenses", is_expense(), "record_id"
    ).selectExpr("record_id", "batch_id", "amount", "approval_status", "bigint(NULL)")
    value_columns = (
        "stored_batch_id",
        "stored_amount",
        "stored_status",
        "stored_quantity",
    )

    def join_stored_values(df: DataFrame, stored_df: DataFrame) -> DataFrame:
        key_counts = df.groupBy("business_key").count()
        stored_df = stored_df.toDF("business_key", *value_columns)
        lookup_df = materialize(
            key_counts.join(stored_df, "business_key"), "stored-values"
        )
        joined_df = skew_safe_join(df, lookup_df, "business_key", "count")
        return joined_df.select("record_type", "line_seq", "outcome", *value_columns)

    sale_outcomes = join_stored_values(outcomes.filter(is_sale()), sales)
    return sale_outcomes.unionByName(
        join_stored_values(outcomes.filter(is_expense()), expenses)
    )


def _write_loader_inputs(data: DataFolder) -> str:
    """Write the reference and staged tables as CSV to a new loader input folder; return its path."""
    reference_data = ReferenceDataFolder(
        data.spark, new_scratch_path(data.spark, "handover")
    )
    paths = {name: reference_data.path(name) for name in schemas.REFERENCE_TABLES}
    paths["staged_sales"] = f"{reference_data.folder}/{SALES_CSV}"
    paths["staged_expenses"] = f"{reference_data.folder}/{EXPENSES_CSV}"
    write_tasks = (
        partial(append_csv, data[name], path) for name, path in paths.items()
    )
    run_concurrently(data.spark, *write_tasks)
    return reference_data.folder


def _count_sales_and_items(
    sales: DataFrame, items: DataFrame, suffix: str
) -> DataFrame:
    """Return the sale count, item row count and total quantity per branch."""
    item_totals = items.groupBy("record_id").agg(
        count("*").alias("n"), F.sum("quantity").alias("units")
    )
    return (
        sales.join(item_totals, "record_id", "left")
        .groupBy("branch_id")
        .agg(
            count("*").alias(f"sales_{suffix}"),
            sum_or_zero("n").alias(f"items_{suffix}"),
            sum_or_zero("units").alias(f"quantity_{suffix}"),
        )
    )
