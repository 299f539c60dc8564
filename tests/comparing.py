"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from decimal import Decimal
from importlib import import_module

import duckdb
from pyspark.sql import Row

from tillhouse import schemas
from tillhouse.queries import loads_sql, runs_sql, totals_sql
from tillhouse.queries.catalog import discover_queries

QUERIES = discover_queries()

# A query's reference SQL is the constant with its uppercased name in the sibling *_sql module.
WHOLE_RESULTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
# For queries with estimates or generated ids, the reference SQL covers all rows but only the
# columns that can be compared exactly.
EXACT_COLUMNS = {
    "clean_sales_run": runs_sql.CLEANED_SALES,
    "clean_run_summary": runs_sql.CLEANING_COUNTERS,
    "clean_run_findings": runs_sql.SALES_TO_REVIEW,
    "scheduled_clean_and_load": runs_sql.SALES_AFTER_SCHEDULED_LOAD,
    "regression_imputation": totals_sql.SALES_TO_ESTIMATE,
    "regression_holdout_error": totals_sql.MEDIAN_HOLDOUT_ERROR,
    "insert_menu_items": loads_sql.MENU_AFTER_INSERT,
    "upsert_sale_items": loads_sql.ITEMS_AFTER_UPSERT,
}


def run_reference_sql(folder, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(columns: list[str], rows: list[Row], name: str, folder) -> None:
    sql_columns, expected = run_reference_sql(
        folder, WHOLE_RESULTS.get(name) or EXACT_COLUMNS[name]
    )
    if name in WHOLE_RESULTS:
        assert columns == sql_columns
    assert_same_rows(
        [[row[column] for column in sql_columns] for row in rows], expected
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, allowing float differences due to summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal)
    ]
    return exact_values, [
        float(value) for value in row if isinstance(value, float | Decimal)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
