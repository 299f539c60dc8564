"""Split an unfamiliar feed into one narrow table per record type.

Intended for exploration, where each type's columns are inferred from the data. Jobs use the
declared schema instead, so that a small batch cannot drop a column needed downstream.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tillhouse.operators.profiling import column_completeness
from tillhouse.operators.records import EXPENSE, SALE, is_expense, is_sale, nan_to_null
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitFeed:
    """Sales and expense tables, their column completeness, and the count of other records."""

    sales: DataFrame
    expenses: DataFrame
    kept_columns: DataFrame
    n_neither: int


def split_feed(records: DataFrame) -> SplitFeed:
    """Split records by type, dropping the columns that are entirely null for each type."""
    records = nan_to_null(records)
    known_type = when(is_sale() | is_expense(), col("record_type"))
    completeness_df = column_completeness(
        records.withColumn("record_type", known_type), by=["record_type"]
    )
    # One row per column and record type (sale, expense or other).
    completeness_df = materialize(completeness_df, "fill")
    column_stats = completeness_df.collect()
    n_other = next((row.n_rows for row in column_stats if row.record_type is None), 0)
    if n_other:
        log.warning("%d records are neither a sale nor an expense", n_other)

    def select_by_type(record_type: str) -> DataFrame:
        columns = [
            row.column_name
            for row in column_stats
            if row.record_type == record_type and row.n_filled
        ]
        return records.filter(col("record_type") == record_type).select(columns)

    populated_columns_df = completeness_df.filter(
        isnotnull("record_type") & (col("n_filled") > 0)
    )
    return SplitFeed(
        select_by_type(SALE), select_by_type(EXPENSE), populated_columns_df, n_other
    )
