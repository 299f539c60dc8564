"""Tests for writing the archive's daily partitions."""

from datetime import date, timedelta

from tests.building import make_expense, rows, sale, table
from tillhouse import schemas
from tillhouse.sources.json_archive import read_archive, write_archive
from tillhouse.sources.scratch import materialize


def archive_sales(spark, folder, n_days):
    """Archive two sales per day in one task and return the expected (transaction ID, day) pairs."""
    days = [str(date(2026, 1, 1) + timedelta(i % n_days)) for i in range(2 * n_days)]
    sales = [sale(i, ingested_at=f"{day}T12:00:00Z") for i, day in enumerate(days)]
    sales_df = materialize(table(spark, "staged_sales", sales).coalesce(1), "sales")
    write_archive(sales_df, table(spark, "staged_expenses", [make_expense()]), folder)
    return sorted((f"T{i}", day) for i, day in enumerate(days))


def archived(spark, folder):
    sales_df = read_archive(spark, folder, schemas.STAGED_SALES).filter(
        "record_type = 'SALE'"
    )
    return rows(sales_df, "transaction_id", "run_day")


def test_write_skips_sort_for_few_partitions(spark, tmp_path):
    expected = archive_sales(spark, str(tmp_path), 5)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(2)
    )
    for plan in (executions.apply(i).physicalPlanDescription() for i in range(2)):
        assert str(tmp_path) in plan and "Sort" not in plan
    assert archived(spark, str(tmp_path)) == expected


def test_write_preserves_records_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    assert archive_sales(spark, str(tmp_path), 70) == archived(spark, str(tmp_path))
