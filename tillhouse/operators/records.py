"""Filter the feed by record type: sales and expenses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, nanvl

from tillhouse import schemas
from tillhouse.functions.columns import null_to_empty
from tillhouse.functions.numbers import safe_divide

SALE = "SALE"
EXPENSE = "EXPENSE"


def is_sale() -> Column:
    return col("record_type") == SALE


def is_expense() -> Column:
    return col("record_type") == EXPENSE


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Upstream tools send NaN for missing numbers."""
    double_columns = [
        field.name for field in df.schema if field.dataType == schemas.DOUBLE
    ]
    return df.withColumns({name: nanvl(name, lit(None)) for name in double_columns})


def select_sales(records: DataFrame) -> DataFrame:
    """Return sales records without the expense-only columns."""
    return nan_to_null(records.filter(is_sale()).drop(*schemas.EXPENSE_ONLY_FIELDS))


def select_expenses(records: DataFrame) -> DataFrame:
    """Return expense records without the sale-only columns."""
    return nan_to_null(records.filter(is_expense()).drop(*schemas.SALE_ONLY_FIELDS))


def select_sales_and_expenses(records: DataFrame) -> DataFrame:
    """Return sales and expense records with all columns."""
    return nan_to_null(records.filter(is_sale() | is_expense()))


def compute_record_type_shares(records: DataFrame) -> DataFrame:
    """Compute each batch's record type distribution. Anomalies indicate an upstream change."""
    counts_df = records.groupBy(null_to_empty("batch_id")).agg(
        count("*").alias("n_records"),
        count_if(is_sale()).alias("n_sales"),
        count_if(is_expense()).alias("n_expenses"),
    )
    return counts_df.select(
        "*",
        (col("n_records") - col("n_sales") - col("n_expenses")).alias("n_other"),
        safe_divide("n_sales", "n_records").alias("sale_share"),
        safe_divide("n_expenses", "n_records").alias("expense_share"),
    )
