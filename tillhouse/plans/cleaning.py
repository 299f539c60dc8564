"""Cleaning pipeline: turn landed batch files into cleaned sales, expenses and data profiles.

The steps run in order: split records by type, repair branch fields, correct menu item names,
impute totals and validate the imputed totals. No step drops records.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, struct

from tillhouse import schemas
from tillhouse.functions.columns import holds
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.sales import ALGEBRAIC, exact_total, is_estimated
from tillhouse.operators import formula, imputation, plausibility, profiling
from tillhouse.operators.branches import repair_branches
from tillhouse.operators.combine import with_labels, combine_summaries
from tillhouse.operators.estimators import Estimator, fit_estimator
from tillhouse.operators.plausibility import SubtotalFence
from tillhouse.operators.records import (
    select_expenses,
    select_sales_and_expenses,
    select_sales,
)
from tillhouse.operators.spelling import DEFAULT_CUTOFF, Menu, correct_orders
from tillhouse.session import run_concurrently, default_settings
from tillhouse.sources.csv_tables import append_csv
from tillhouse.sources.landing import (
    PullWindow,
    broken_files,
    build_file_manifest,
    flatten_records,
    read_batches,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import TableProvider

log = logging.getLogger(__name__)

SALES_CSV = "sales.csv"
EXPENSES_CSV = "expenses.csv"
# Reports written whenever a run is saved: data that could not be read or repaired.
EXCEPTION_LISTS = ("broken_files", "unknown_branches")
EMPTY_ORDER = "empty_completed_order"
FORMULA_MISMATCH = "formula_mismatch"

# Each row holds all records of a parsed file, so batches of thousands of rows use too much memory.
_SMALL_READER_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


def clean_sales(
    records: DataFrame,
    lists: TableProvider,
    cutoff: float = DEFAULT_CUTOFF,
    fit: Callable[[DataFrame], Estimator] = fit_estimator,
    storable: bool = False,
) -> DataFrame:
    """Return the sales in ``records`` after branch repair, typo fixes, imputation and flagging.

    ``fit`` trains the estimator for totals that cannot be derived algebraically. If ``storable``
    is set, estimates are clamped to the range that the warehouse accepts.
    """
    repaired = repair_branches(select_sales(records), lists["branch_registry"]).drop(
        "resolved"
    )
    corrected = correct_orders(repaired, Menu.of(lists["menu_list"]), cutoff)
    sales = materialize(imputation.impute_algebraic(corrected), "sales")
    return materialize(imputation.complete_and_check(sales, fit, storable), "cleaned")


def clean_expenses(records: DataFrame, lists: TableProvider) -> DataFrame:
    """Return the expenses in ``records`` with branch names taken from the registry."""
    return repair_branches(select_expenses(records), lists["branch_registry"]).drop(
        "resolved"
    )


def unknown_branches(records: DataFrame, lists: TableProvider) -> DataFrame:
    """Return each branch id missing from the registry (new or malformed) with its ``n_records``."""
    per_branch = select_sales_and_expenses(records).groupBy("branch_id")
    counts = per_branch.agg(count("*").alias("n_records"))
    return counts.join(lists["branch_registry"], "branch_id", "left_anti")


def warn_of_unknown_branches(records: DataFrame, lists: TableProvider) -> None:
    """Log how many branch ids are missing from the registry and how many records are affected."""
    agg_exprs = "count(*)", "sum(n_records)", "max_by(branch_id, n_records)"
    summary = unknown_branches(records, lists).selectExpr(*agg_exprs).first()
    if summary[0]:
        log.warning(
            "the registry lacks %d branch ids of %d records, most often %r", *summary
        )


def clean_records(
    records: DataFrame, lists: TableProvider, **options
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned sales and expenses. ``options`` are passed to ``clean_sales``."""
    with default_settings(records.sparkSession, _SMALL_READER_BATCH_CONF):
        sales, expenses = run_concurrently(
            records.sparkSession,
            lambda: clean_sales(records, lists, **options),
            lambda: materialize(clean_expenses(records, lists), "expenses"),
        )
    # Cleaning preserves every record and branch id, and materialized columns are cheap to reread.
    warn_of_unknown_branches(
        sales.unionByName(expenses, allowMissingColumns=True), lists
    )
    return sales, expenses


def save_sales(sales: DataFrame, folder: str) -> None:
    append_csv(sales.select(schemas.CLEANED_SALES.names), f"{folder}/{SALES_CSV}")


def save_expenses(expenses: DataFrame, folder: str) -> None:
    append_csv(
        expenses.select(schemas.CLEANED_EXPENSES.names), f"{folder}/{EXPENSES_CSV}"
    )


@dataclass(frozen=True)
class CleaningRun:
    """The result of a cleaning run. Each report is computed lazily on first access."""

    batches: DataFrame
    records: DataFrame
    sales: DataFrame
    expenses: DataFrame
    pulled_at: datetime
    lists: TableProvider

    PARTS = (
        "counters",
        "manifest",
        "broken_files",
        "unknown_branches",
        "findings",
        "implausible_sales",
        "formula_check",
        "sales_profile",
        "expense_profile",
        "branch_quality",
        "flagged_comparison",
        "branch_scorecard",
        "cleaned_flagged_comparison",
        "plausibility",
        "duplicates",
    )

    def report_path(self, output: str, report_name: str) -> str:
        return (
            f"{output}/reports/{self.pulled_at:%Y%m%dT%H%M%S.%fZ}/{report_name}.parquet"
        )

    def save(self, output: str, report_names: Iterable[str]) -> None:
        """Append to the CSV tables and write each named report in full to its ``report_path``."""

        def write_report(report_name: str) -> None:
            getattr(self, report_name).write.parquet(
                self.report_path(output, report_name)
            )

        run_concurrently(
            self.sales.sparkSession,
            lambda: save_sales(self.sales, output),
            lambda: save_expenses(self.expenses, output),
            *(partial(write_report, report_name) for report_name in report_names),
        )

    @cached_property
    def counters(self) -> DataFrame:
        """A single-row summary of the data read, corrected, imputed and flagged as implausible."""
        file_counts = self.batches.agg(
            count("*").alias("n_files"),
            count_if(col("file_status") == "broken").alias("n_broken_files"),
            sum_or_zero("n_records").alias("n_records"),
        )
        record_counts = self.sales.agg(
            count("*").alias("n_sales"),
            self.expenses.agg(count("*")).scalar().alias("n_expenses"),
            *_cleaning_count_columns(),
        )
        formula_stats = self.formula_check.selectExpr(
            "n_checked AS n_formula_checked", "match_rate AS formula_match_rate"
        )
        implausible_count = self.implausible_sales.agg(
            count("*").alias("n_implausible")
        )
        return combine_summaries(
            file_counts, record_counts, formula_stats, implausible_count
        )

    @cached_property
    def manifest(self) -> DataFrame:
        """Every ingested file, with its timestamps, status and record count."""
        return build_file_manifest(self.batches, self.pulled_at)

    @cached_property
    def broken_files(self) -> DataFrame:
        return broken_files(self.batches)

    @cached_property
    def unknown_branches(self) -> DataFrame:
        return unknown_branches(self._cleaned, self.lists)

    @cached_property
    def findings(self) -> DataFrame:
        """One row per sale and review reason. Only raw source values are checked."""
        sales = self.sales
        position = struct("object_key", "record_pos")
        mismatches = formula.mismatching_sales(
            sales.filter(~imputation.is_imputed()), position
        )
        anomalies = plausibility.subtotal_anomalies(sales, self._fence)
        empty_orders = sales.filter(plausibility.is_empty_completed_order())
        return (
            with_labels(mismatches, reason=FORMULA_MISMATCH)
            .unionByName(anomalies, allowMissingColumns=True)
            .unionByName(
                with_labels(empty_orders, reason=EMPTY_ORDER), allowMissingColumns=True
            )
            .select(
                "object_key",
                "record_pos",
                col("reason").alias("finding"),
                "transaction_id",
                "branch_id",
                "order_subtotal",
                "discount_applied",
                exact_total().alias("exact_total"),
                "total_amount",
                "imputation_method",
                "predicted_total",
                "upper_fence",
                holds("is_example").alias("is_example"),
            )
        )

    @cached_property
    def implausible_sales(self) -> DataFrame:
        """Sales whose imputed total is flagged for manual review."""
        return self.sales.filter(col("imputation_flagged_implausible"))

    @cached_property
    def formula_check(self) -> DataFrame:
        """The formula's match rate on the raw sales, before imputation."""
        raw_records = flatten_records(
            self.batches, "record_type", *formula.MONEY_FIELDS
        )
        return formula.validate_formula(select_sales(raw_records))

    @cached_property
    def sales_profile(self) -> DataFrame:
        return _sort_by_null_rate(profiling.field_profile(self.sales))

    @cached_property
    def expense_profile(self) -> DataFrame:
        return _sort_by_null_rate(profiling.field_profile(self.expenses))

    @cached_property
    def branch_quality(self) -> DataFrame:
        return self._sent_quality.orderBy(desc("total_amount_null_rate"), "branch_id")

    @cached_property
    def flagged_comparison(self) -> DataFrame:
        return profiling.compare_flagged_branches(self._sent_quality)

    @cached_property
    def branch_scorecard(self) -> DataFrame:
        """Per-branch null rates before and after cleaning, with typo fix and imputation counts."""
        raw_null_rates = self._sent_quality.selectExpr(
            "branch_id",
            "total_amount_null_rate AS sent_total_null_rate",
            "branch_name_null_rate AS sent_name_null_rate",
        )
        cleaning_counts = self.sales.groupBy("branch_id").agg(
            *_cleaning_count_columns()
        )
        return (
            self._cleaned_quality.join(raw_null_rates, "branch_id")
            .join(cleaning_counts, "branch_id")
            .select(
                "branch_id",
                "is_flagged_branch",
                "n_sales_records",
                "n_expense_records",
                *raw_null_rates.columns[1:],
                *profiling.NULL_RATES,
                *cleaning_counts.columns[1:],
            )
        )

    @cached_property
    def cleaned_flagged_comparison(self) -> DataFrame:
        return profiling.compare_flagged_branches(self._cleaned_quality)

    @cached_property
    def plausibility(self) -> DataFrame:
        return plausibility.plausibility_summary(self.sales, self._fence)

    @cached_property
    def duplicates(self) -> DataFrame:
        sales_duplicates = profiling.duplicate_check(self.sales, "transaction_id")
        return sales_duplicates.unionByName(
            profiling.duplicate_check(self.expenses, "record_id")
        )

    @cached_property
    def _fence(self) -> SubtotalFence:
        return SubtotalFence.exact(self.sales)

    @cached_property
    def _sent_quality(self) -> DataFrame:
        fields = "record_type", "branch_id", *profiling.NULL_RATES.values()
        return profiling.branch_quality(flatten_records(self.batches, *fields))

    @cached_property
    def _cleaned(self) -> DataFrame:
        return self.sales.unionByName(self.expenses, allowMissingColumns=True)

    @cached_property
    def _cleaned_quality(self) -> DataFrame:
        return profiling.branch_quality(self._cleaned)


def run_cleaning(
    spark: SparkSession,
    landing: str,
    lists: TableProvider,
    window: PullWindow | None = None,
    cutoff: float = DEFAULT_CUTOFF,
    output: str | None = None,
    reports: Iterable[str] = (),
) -> CleaningRun:
    """Clean the batch files in ``window`` (default: all) and append to CSVs in ``output`` if given.

    Appends are not deduplicated; the loader's upserts handle duplicates from overlapping runs.
    The reports named in ``EXCEPTION_LISTS`` and ``reports`` are also written to ``output``.
    """
    pulled_at = datetime.now(UTC)
    batches = read_batches(spark, landing, window)
    records = flatten_records(batches)
    sales, expenses = clean_records(records, lists, cutoff=cutoff)
    run = CleaningRun(batches, records, sales, expenses, pulled_at, lists)
    if output:
        run.save(output, {*EXCEPTION_LISTS, *reports})
    return run


def _cleaning_count_columns() -> list[Column]:
    return [
        count_if("order_items_typo_fixed").alias("n_typo_fixed"),
        count_if(col("imputation_method") == ALGEBRAIC).alias("n_algebraic"),
        count_if(is_estimated()).alias("n_estimated"),
    ]


def _sort_by_null_rate(profile: DataFrame) -> DataFrame:
    return profile.orderBy(desc("null_rate"), "column_name")
